"""Queries that run the streaming jobs on historical warehouse data."""
