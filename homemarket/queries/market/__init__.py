"""Queries for the dashboard summary and other supply, demand and price metrics."""
