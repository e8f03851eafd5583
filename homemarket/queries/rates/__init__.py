"""Queries for mortgage rates and their impact on affordability and sales."""
