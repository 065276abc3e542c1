"""Data quality checks for the order feed and the warehouse."""
