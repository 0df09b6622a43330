"""Batch operators over station lists, trip logs, the status feed and rider requests."""
