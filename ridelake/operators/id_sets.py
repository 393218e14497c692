"""Exact distinct counts using id bitmaps, which support partial aggregation before the shuffle.

``count_distinct`` shuffles one row per distinct id. Ids that occur together, such as those of one park's rides, are
usually close in value, so one row per block of 64 ids shuffles several times fewer rows. A large set is distributed
across many such rows and is never materialized in one place.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    lit,
    pmod,
    shiftright,
    when,
    zeroifnull,
)

BLOCK = "id_block"
_BLOCK_BITS = 6


def build_id_bitmaps(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    conditions: Mapping[str, Column],
    *extra_aggs: Column,
) -> DataFrame:
    """Group by ``keys`` and ``BLOCK``, building a bitmap of the matching ``id_col`` values for each of ``conditions``.

    Null ids are excluded from all bitmaps. Their rows form a separate block, so they still count in ``extra_aggs``.
    """
    bit = call_function(
        "shiftleft",
        lit(1).cast("bigint"),
        pmod(id_col, lit(2**_BLOCK_BITS)).cast("int"),
    )
    bitmaps = (
        zeroifnull(bit_or(when(condition, bit))).alias(name)
        for name, condition in conditions.items()
    )
    return df.groupBy(*keys, shiftright(id_col, _BLOCK_BITS).alias(BLOCK)).agg(
        *bitmaps, *extra_aggs
    )


def bitmap_cardinality(bitmap: Column | str) -> Column:
    """Return an aggregate expression that counts the distinct ids in a bitmap across all its blocks."""
    return F.sum(bit_count(bitmap))
