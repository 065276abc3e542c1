"""Sales analytics on Spark: load a star-schema warehouse, report on it and keep it up to date."""

__version__ = "0.1.0"
