"""Near-duplicate detection using MinHash with tensored LSH banding. ``dedup`` is the entry point."""
