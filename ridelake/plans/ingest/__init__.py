"""Ingest API responses into bronze files and orchestrate landing and publishing."""
