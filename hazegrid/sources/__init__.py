"""Data sources: stored tables, CSV and GeoJSON files, and the station service."""
