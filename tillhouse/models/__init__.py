"""Customer, product and store models trained on the curated data."""
