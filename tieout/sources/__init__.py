"""Readers and writers for Parquet tables, delivered CSV files and workbooks, and job output directories."""
