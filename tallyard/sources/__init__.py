"""Table schemas and utilities for reading and publishing folders of Parquet tables."""
