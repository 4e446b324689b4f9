"""Spark jobs that ingest, validate, transform and serve a public registry of small businesses."""

__version__ = "0.1.0"
