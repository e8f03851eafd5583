"""Queries that ingest delivered CSV files into datasets."""
