"""Readers and writers for tables, delimited files and small documents."""
