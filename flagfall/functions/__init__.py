"""Column expressions for the feed's business rules, shared by batch and streaming jobs."""
