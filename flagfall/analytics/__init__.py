"""Reports on the trip fact table. Each takes it as a DataFrame, either stored or derived."""
