"""Validation rules and categories for wait times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

RIDE_KEY = ("park_id", "ride_id")

# Category labels, and the inclusive upper bounds in minutes for short and medium waits.
CATEGORIES = ("None", "Short", "Medium", "Long", "Unknown")
SHORT_WAIT_MAX_MINUTES = 15
MEDIUM_WAIT_MAX_MINUTES = 45


def wait_category_sql(wait_expr: str) -> str:
    """Build SQL that categorizes a wait time. Feeds occasionally report negative waits, which count as short."""
    return (
        f"CASE WHEN {wait_expr} IS NULL THEN 'Unknown' WHEN {wait_expr} > {MEDIUM_WAIT_MAX_MINUTES} THEN 'Long'"
        f" WHEN {wait_expr} > {SHORT_WAIT_MAX_MINUTES} THEN 'Medium' WHEN {wait_expr} = 0 THEN 'None' ELSE 'Short' END"
    )


def categorize_wait() -> Column:
    """Return the category of a reading's ``wait_time``."""
    return expr(wait_category_sql("wait_time"))


def is_long_wait() -> Column:
    """Check whether a reading's ``wait_time`` is in the long category."""
    return col("wait_time") > MEDIUM_WAIT_MAX_MINUTES


def is_valid_wait() -> Column:
    """Check that the ride is open and its ``wait_time`` is non-negative."""
    return expr("is_open AND wait_time >= 0")


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. Unlike ``dropna``, this is pushed down to the file scan."""
    return df.filter(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def filter_valid_waits(readings: DataFrame, *id_cols: str) -> DataFrame:
    """Keep readings with a valid wait time and no nulls in ``id_cols``."""
    return filter_not_null(readings, *id_cols).filter(is_valid_wait())
