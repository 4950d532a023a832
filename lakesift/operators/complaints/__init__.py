"""Top complaint types by location, and their trends over time."""
