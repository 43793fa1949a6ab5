"""Readers and writers for Parquet tables, file trees, audit log folders and checkpoint folders."""
