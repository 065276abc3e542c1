"""Structured Streaming jobs over the order feed and the landing folder of CSV exports."""
