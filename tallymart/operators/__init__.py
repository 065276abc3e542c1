"""DataFrame operators for the star schema and its underlying joins, rankings and time series."""
