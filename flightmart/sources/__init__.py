"""Data sources and sinks: CSV files, Parquet, object stores and databases."""
