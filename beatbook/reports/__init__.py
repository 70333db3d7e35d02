"""Extracts that feed dashboards."""
