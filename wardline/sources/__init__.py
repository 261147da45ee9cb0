"""Data sources and sinks: Parquet directories, the store, CSV files and scratch space."""
