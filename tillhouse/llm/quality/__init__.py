"""Quality filters with a statistical bound on false rejections. ``rules`` is the entry point."""
