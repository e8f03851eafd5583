"""Queries that track listing and home history across exports."""
