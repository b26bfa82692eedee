"""Reads and writes: Parquet datasets, catalog tables, nested lists, document and cell stores."""
