"""Change processing for loaded incidents: versions, corrections and incremental maintenance."""
