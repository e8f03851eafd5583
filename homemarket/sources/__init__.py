"""Readers and writers: CSV exports, GeoJSON layers, rate files, stored tables and scratch space."""
