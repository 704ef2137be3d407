"""I/O for Parquet tables, CSV files, versioned tables and scratch directories."""
