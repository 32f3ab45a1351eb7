"""Readers and writers: log files, Parquet tables, a relational database and JSON exports."""
