"""Readers and writers: landed rows (Parquet and CSV), the star store, scratch space."""
