"""Structured Streaming jobs over export batches landing as Parquet files."""
