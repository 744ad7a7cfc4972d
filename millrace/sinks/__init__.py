"""Writers for files, topics, tables, search indexes and SQL databases."""
