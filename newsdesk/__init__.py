"""Ingest, clean and analyse news archives on Spark."""

__version__ = "0.2.0"
