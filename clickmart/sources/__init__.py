"""Readers and writers: Parquet inputs and tables, export shards, CSV files and the catalog."""
