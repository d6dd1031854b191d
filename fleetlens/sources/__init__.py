"""Readers of trace tables (Parquet and CSV shards), raw-line parsing and batch ingest."""
