"""Readers for files, topics, keyed logs, tables and SQL databases."""
