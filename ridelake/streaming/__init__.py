"""Structured Streaming jobs that keep the lake, the silver tables and live views up to date.

The jobs never drop late data, so they cannot use event-time watermarks, and Spark's state store would grow
unbounded. Instead, each job uses the day-partitioned table it maintains as its state: a micro-batch reads and
rewrites only the affected partitions, regardless of their age.
"""
