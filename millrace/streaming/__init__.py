"""Streaming query execution, event time and the dead-letter queue."""
