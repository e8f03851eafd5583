"""Geospatial queries: school districts, grid cells and nearest neighbours."""
