"""Toxicity scoring with a linear classifier chain: ``training`` fits it, ``chain`` applies it."""
