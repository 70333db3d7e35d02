"""Data tests, quality gates and data profiling."""
