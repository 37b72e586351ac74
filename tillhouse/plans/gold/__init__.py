"""Silver-to-gold jobs that build the star schema, dimension history and summary tables."""
