"""Structured Streaming jobs over a usage log landed as Parquet files."""
