"""Readers and writers for tables, CSV files, filing directories, vendor responses and databases."""
