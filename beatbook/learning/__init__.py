"""Machine learning models trained on the current incidents."""
