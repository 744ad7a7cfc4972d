"""Small helpers for binary formats that Spark has no built-in reader for."""
