"""Reusable physical patterns: skew-safe sequences and the spatial candidate join."""
