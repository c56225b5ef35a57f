"""Streaming versions of the jobs over Parquet line files landing in a folder."""
