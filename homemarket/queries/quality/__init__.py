"""Queries for data profiling, quality audits and record repair."""
