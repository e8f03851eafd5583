"""Queries for brokerage office market share and inter-office transactions."""
