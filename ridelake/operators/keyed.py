"""Skew-resistant operators for selecting and joining rows by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, row_number, struct, xxhash64

from ridelake.session import get_shuffle_partitions

_BROADCAST_ROWS = 200_000


def greatest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the ``order`` columns of the greatest row per key, along with ``extra_aggs``.

    Rows are compared column by column: nulls lowest, true above false, strings by code point. Using an aggregate
    instead of a window allows partial aggregation before the shuffle.
    """
    max_df = rows.groupBy(*keys).agg(F.max(struct(*order)).alias("_best"), *extra_aggs)
    return max_df.select(*keys, "_best.*", *max_df.columns[len(keys) + 1 :])


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key with their ``rank``. Spark also applies the limit before the shuffle."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", rank).filter(col("rank") <= n)


def null_safe_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *extra_conditions: Column,
) -> DataFrame:
    """Join on null-safe equality of ``keys`` plus ``extra_conditions``, letting Spark split skewed keys in ``rows``.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle. In a plain
    join, a ``lookup_df`` that was just grouped by ``keys`` would keep its partitioning and prevent the split.
    Null-safe keys hash differently, which forces a new shuffle.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    key_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(
        lookup_df.withColumnsRenamed(key_aliases),
        [*key_conditions, *extra_conditions],
        how,
    ).drop(*key_aliases.values())


def with_join_hint(lookup_df: DataFrame, rows: int) -> DataFrame:
    """Hint a broadcast join for a narrow ``lookup_df`` if its row count ``rows`` is small, else a sort-merge join.

    Spark's own estimate uses file size, and keys compress so well that millions of rows can look like a small table.
    """
    return lookup_df.hint("broadcast" if rows <= _BROADCAST_ROWS else "merge")


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[Column | str],
    how: str = "left",
) -> DataFrame:
    """Run a ``null_safe_join`` salted by ``salt_cols`` to spread each key across all tasks, with or without AQE.

    A ``lookup_df`` row is replicated only for the salts that occur for its key, so rare keys cost nothing extra.
    Finding those salts scans the key columns of ``rows`` a second time. ``how`` must be ``left`` or ``inner``.
    """
    salted_df = rows.withColumn(
        "_salt",
        pmod(xxhash64(*salt_cols), lit(get_shuffle_partitions(rows.sparkSession))),
    )
    salted_lookup_df = null_safe_join(
        salted_df.select(*keys, "_salt").distinct(), lookup_df, keys
    )
    return null_safe_join(salted_df, salted_lookup_df, [*keys, "_salt"], how).drop(
        "_salt"
    )
