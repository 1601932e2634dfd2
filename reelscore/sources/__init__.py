"""Readers and writers: raw lines, CSV, the Parquet store, versioned tables and shared scratch space."""
