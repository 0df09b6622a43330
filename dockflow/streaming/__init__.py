"""Structured Streaming jobs over the live status feed, rider requests and trip files."""
