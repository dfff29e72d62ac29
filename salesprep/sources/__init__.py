"""Readers and writers: Parquet folders, catalog tables, CSV files and workbooks."""
