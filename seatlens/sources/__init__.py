"""I/O for Parquet inputs, CSV files, stored tables, reports and scratch storage."""
