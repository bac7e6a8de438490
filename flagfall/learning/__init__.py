"""Machine learning models trained on the trip fact table."""
