"""I/O for Parquet inputs, CSV files, published outputs and scratch space."""
