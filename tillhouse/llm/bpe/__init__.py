"""Byte-level byte-pair encoding (BPE) using a published rank file. ``codec`` is the entry point."""
