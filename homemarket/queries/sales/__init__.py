"""Queries for per-sale features, segment summaries and outliers."""
