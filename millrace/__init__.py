"""Ingestion, change data capture, conversion and backup jobs for Apache Spark."""

from millrace.session import build_session, configure

__all__ = ["__version__", "build_session", "configure"]
__version__ = "0.1.0"
