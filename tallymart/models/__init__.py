"""Statistical models fitted to the orders."""
