"""Storage for job results: atomically updated Parquet tables and shared scratch space."""
