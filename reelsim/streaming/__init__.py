"""Structured Streaming jobs over the rating log: running item stats, daily counts, an upserted
current-rating table and an incrementally maintained similar-items table."""
