"""Queries that fit models to the warehouse data."""
