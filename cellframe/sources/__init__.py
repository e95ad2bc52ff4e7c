"""Readers: Parquet tables, raw model files, chunked array stores and catalogs."""
