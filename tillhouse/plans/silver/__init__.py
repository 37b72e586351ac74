"""Bronze-to-silver loads: clean, validate and deduplicate to one current row per business key."""
