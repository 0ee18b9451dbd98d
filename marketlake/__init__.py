"""A PySpark warehouse for market quotes: validation, history, reports, streams and models."""

__version__ = "0.1.0"
