"""Data ingestion: the JSON feed, the landing folder, the loader and neighbouring forces' data."""
