"""Ingestion and analytics for book reviews and their catalog, on Apache Spark."""

__version__ = "0.1.0"
