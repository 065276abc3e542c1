"""Dashboard filter options and per-selection panels."""
