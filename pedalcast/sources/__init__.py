"""Readers and writers for Parquet tables, delimited files, databases and the shared folder."""
