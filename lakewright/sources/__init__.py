"""Readers for tables, landing folders, delimited text and JSON documents."""
