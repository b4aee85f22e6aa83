"""Readers for tables, folders, zip drops, workbooks and lookup files."""
