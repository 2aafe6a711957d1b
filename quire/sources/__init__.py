"""Readers: Parquet tables, text files and literal rows."""
