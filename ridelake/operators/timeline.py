"""Time-series operators that partition each key's history into slices of one UTC day.

A window partitioned by park or ride would sort that key's entire history in one task. These operators partition by
key *and* slice, and carry only the data needed for exact results across slice boundaries. Timestamps must not
be null. Durations are in microseconds, as in ``functions.clock``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnull,
    lead,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from ridelake.functions.clock import (
    DAY,
    HOUR,
    elapsed_micros,
    time_bucket_index,
    period_start,
    add_micros,
)
from ridelake.functions.waits import filter_not_null
from ridelake.operators.keyed import null_safe_join
from ridelake.session import get_shuffle_partitions
from ridelake.sources.workspace import checkpoint

# An aggregate that can also be applied to its own partial results, such as F.sum, F.min or F.max.
AggregateFunction = Callable[[Column | str], Column]

_SLICE = "_slice"


def with_bounded_window(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    *,
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Add window columns with a maximum lookback of ``before`` and a maximum lookahead of ``after``.

    ``build_columns`` receives a window ordered by ``time_col`` in microseconds. Rows near midnight are replicated
    into the adjacent day. Rows outside the requested bounds may or may not be in the window.
    """
    target_slices = sequence(
        time_bucket_index(add_micros(time_col, -after), DAY),
        time_bucket_index(add_micros(time_col, before), DAY),
    )
    # Spark sorts fastest on the first column, so put the most selective key first.
    window = Window.partitionBy(*reversed(keys), _SLICE).orderBy("_micros")
    return (
        df.select(
            "*",
            unix_micros(time_col).alias("_micros"),
            explode(target_slices).alias(_SLICE),
        )
        .withColumns(dict(build_columns(window)))
        .filter(col(_SLICE) == time_bucket_index(time_col, DAY))
        .drop(_SLICE, "_micros")
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    aggregations: Mapping[str, tuple[AggregateFunction, Column]],
    *,
    exclusive: bool = False,
    backwards: bool = False,
) -> DataFrame:
    """Add a cumulative column for each of ``aggregations``, covering the key's full history up to the current row.

    ``exclusive`` excludes rows with the same timestamp, and ``backwards`` accumulates in reverse time order. Each slice
    is seeded with one extra row that aggregates the preceding slices, so the per-key sort sees only one row per day.
    """
    direction = -1 if backwards else 1
    values = {name: value for name, (_, value) in aggregations.items()}
    sliced_df = df.withColumns(
        {
            _SLICE: time_bucket_index(time_col, DAY) * direction,
            "_micros": unix_micros(time_col) * direction,
            **values,
        }
    )

    def aggregate_over(window: WindowSpec) -> dict[str, Column]:
        return {
            name: agg_func(name).over(window)
            for name, (agg_func, _) in aggregations.items()
        }

    prior_slices_window = (
        Window.partitionBy(*keys)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_df = (
        sliced_df.groupBy(*keys, _SLICE)
        .agg(
            *(
                agg_func(name).alias(name)
                for name, (agg_func, _) in aggregations.items()
            )
        )
        .withColumns(
            {**aggregate_over(prior_slices_window), "_micros": (col(_SLICE) - 1) * DAY}
        )
    )
    running_window = (
        Window.partitionBy(*keys, _SLICE)
        .orderBy("_micros")
        .rangeBetween(Window.unboundedPreceding, -1 if exclusive else Window.currentRow)
    )
    return (
        sliced_df.unionByName(seed_df, allowMissingColumns=True)
        .withColumns(aggregate_over(running_window))
        .filter(col(time_col).isNotNull())
        .drop(_SLICE, "_micros")
    )


def with_previous_time(
    df: DataFrame, keys: Sequence[str], time_col: str, output_col: str
) -> DataFrame:
    """Add the key's latest strictly earlier ``time_col`` value as ``output_col``, with unbounded lookback."""
    return with_running_aggregates(
        df, keys, time_col, {output_col: (F.max, col(time_col))}, exclusive=True
    )


def join_as_of(
    df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    event_time_col: str,
    rows_per_task: int = 100_000,
) -> DataFrame:
    """Left join each row to its key's latest event at or before ``time_col``.

    Timestamp ties go to the greatest event, comparing the remaining columns in order. Null keys never match.

    ``df`` is never sorted by time, however skewed its keys are. The lookup runs once per key and hour present in
    ``df``, splitting that hour into validity intervals at each event. Each row then joins the interval containing it.
    A key and hour with more than ``rows_per_task`` rows is salted.
    """
    payload_cols = [
        column for column in events_df.columns if column not in (*keys, event_time_col)
    ]
    deduped_events_df = (
        filter_not_null(events_df, *keys)
        .groupBy(*keys, col(event_time_col).alias("_since"))
        .agg(F.max(struct(event_time_col, *payload_cols)).alias("_event"))
    )
    hourly_counts_df = df.groupBy(
        *keys, period_start(time_col, HOUR).alias("_since")
    ).agg(count("*").alias("_rows"))
    timeline_df = checkpoint(
        hourly_counts_df.unionByName(deduped_events_df, allowMissingColumns=True)
    )
    hour_window = Window.partitionBy("_hour", *keys).orderBy("_since")
    intervals_df = (
        with_running_aggregates(
            timeline_df, keys, "_since", {"_latest": (F.max, col("_event"))}
        )
        .withColumn("_hour", time_bucket_index("_since", HOUR))
        .withColumns(
            {
                "_until": lead("_since").over(hour_window),
                "_asked": F.max(isnull("_event")).over(hour_window),
            }
        )
        .filter("_asked AND _latest IS NOT NULL")
        .select(*keys, "_hour", "_since", "_until", "_latest.*")
    )

    # Only the largest num_partitions groups can exceed one task's share of the rows, which bounds the broadcast size.
    num_partitions = get_shuffle_partitions(df.sparkSession)
    hour_keys = ["_hour", *keys]
    skewed_hours_df = (
        timeline_df.filter(col("_rows") > rows_per_task)
        .orderBy(desc("_rows"), *keys, "_since")
        .limit(num_partitions)
    )
    num_salts = least(ceil(col("_rows") / rows_per_task), lit(num_partitions)).alias(
        "_salts"
    )
    skewed_hours_df = broadcast(
        skewed_hours_df.select(
            *keys, time_bucket_index("_since", HOUR).alias("_hour"), num_salts
        )
    )

    def with_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        return (
            null_safe_join(side_df, skewed_hours_df, hour_keys, "left")
            .fillna(1, ["_salts"])
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    row_salt = pmod(
        xxhash64(time_col) % num_partitions + spark_partition_id(), col("_salts")
    )
    salted_df = with_salt(
        df.withColumn("_hour", time_bucket_index(time_col, HOUR)), row_salt
    )
    intervals_df = with_salt(intervals_df, explode(sequence(lit(0), col("_salts") - 1)))
    range_conditions = (
        col(time_col) >= col("_since"),
        col("_until").isNull() | (col(time_col) < col("_until")),
    )
    return null_safe_join(
        salted_df, intervals_df, [*hour_keys, "_salt"], "left", *range_conditions
    ).drop("_hour", "_salt", "_since", "_until")


def merge_intervals(
    intervals_df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    aggregations: Mapping[str, AggregateFunction],
    max_gap: int = 0,
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``max_gap`` apart, applying ``aggregations``.

    Intervals are first merged within each day they span. Only results that cross midnight, at most two
    per key and day, are then merged across days.
    """
    first_day = time_bucket_index(start_col, DAY)
    last_day = time_bucket_index(add_micros(end_col, max_gap), DAY)
    window = Window.partitionBy(*keys, _SLICE).orderBy(start_col)

    def merge_within_slices(sliced_df: DataFrame) -> DataFrame:
        prior_max_end = F.max(end_col).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        group_start = when(
            coalesce(elapsed_micros(prior_max_end, start_col) > max_gap, lit(True)),
            col(start_col),
        )
        return (
            sliced_df.withColumn("_opening", group_start)
            .withColumn(start_col, F.max("_opening").over(window))
            .groupBy(*keys, _SLICE, start_col)
            .agg(
                F.max(end_col).alias(end_col),
                *(
                    agg_func(name).alias(name)
                    for name, agg_func in aggregations.items()
                ),
            )
        )

    daily_df = intervals_df.withColumn(
        _SLICE, explode(sequence(first_day, last_day))
    ).withColumns(
        {name: when(col(_SLICE) == first_day, col(name)) for name in aggregations}
    )
    return merge_within_slices(
        merge_within_slices(daily_df).withColumn(
            _SLICE, when(first_day == last_day, first_day)
        )
    ).drop(_SLICE)
