"""Readers and writers: landed report pages, paged APIs, Parquet tables and CSV."""
