"""Structured Streaming jobs over incoming Parquet files. Each job resumes from its own checkpoint."""
