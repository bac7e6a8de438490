"""A PySpark warehouse for taxi trip records: ingest, clean, model, validate and analyse."""

__version__ = "0.1.0"
