"""Business reports that transform silver data into dashboard tables."""
