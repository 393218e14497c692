"""Batch jobs, in pipeline order: ingest, bronze, silver, quality, gold, models.

Each module exposes functions on DataFrames and tables, plus ready-made jobs that run on a data directory. Each
package's ``duckdb_sql`` module provides independent reference queries for the tests.
"""
