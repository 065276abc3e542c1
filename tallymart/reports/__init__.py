"""Standard reports over the full warehouse, and their chart data."""
