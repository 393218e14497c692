"""Spark pipelines for theme-park queue snapshots: from raw JSON to bronze files, silver tables and reports."""

__version__ = "0.1.0"
