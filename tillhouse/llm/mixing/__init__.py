"""Mix potentially overlapping sources to match target weights. ``mixture`` is the entry point."""
