"""I/O for input tables, CSV files, result tables and scratch storage."""
