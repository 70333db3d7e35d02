"""Spatial analysis of incidents: grids, hot spots, boundaries and repeats."""
