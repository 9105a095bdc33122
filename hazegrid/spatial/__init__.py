"""Spatial operators: nearest stations, grids, regions, sites, clusters and hotspots."""
