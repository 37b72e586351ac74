"""Exact substring deduplication using suffix arrays. ``dedup`` is the entry point."""
