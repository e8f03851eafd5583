"""Queries that run individual job steps in isolation to inspect their effect on the data."""
