"""Exploratory analyses of trends, seasonality, products, margins and outliers."""
