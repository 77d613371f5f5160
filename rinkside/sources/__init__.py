"""Readers and writers for tables, cached feed responses and files."""
