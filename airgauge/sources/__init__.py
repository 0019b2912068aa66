"""Readers for Parquet tables, streams of landing files and folders of CSV or JSON files."""
