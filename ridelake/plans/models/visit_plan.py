"""Optimize the ride order for each park and weekday to reduce total wait time.

A visitor starts when the park opens and goes from ride to ride. Each wait depends on the arrival hour, and therefore
on all earlier waits. Spark aggregates the readings into 24 hourly estimates per ride and weekday. An order covering
all of a park's rides is then built greedily and refined by local search, in O(n log n) time for n rides.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, first

from ridelake.functions.waits import RIDE_KEY, filter_valid_waits
from ridelake.operators.keyed import null_safe_join
from ridelake.plans.gold.local_time import compute_weekly_pattern, with_zone_or_utc
from ridelake.registry import job
from ridelake.session import pickle_module_by_value
from ridelake.sources.datasets import read_dataset
from ridelake.sources.workspace import checkpoint

pickle_module_by_value(__name__)

# Ride duration plus walking time to the next queue.
MINUTES_BETWEEN_QUEUES = 10

# Prior weight: above this many readings, an hour's observed mean outweighs the park's daily curve.
_PRIOR_READINGS = 6
# An hour with this share of the park's maximum hourly reading count is considered equally likely open or closed.
_LOW_CONFIDENCE_SHARE = 0.02
# Number of consecutive stops that local search reorders at a time.
_SEARCH_WINDOW_SIZE = 12

_VISIT_KEY = ("park_id", "weekday")
_PLAN_SCHEMA = (
    "park_id BIGINT, weekday INT, position INT, ride_id BIGINT, arrival_local STRING, minutes_after_opening DOUBLE,"
    " expected_wait DOUBLE, planned_wait DOUBLE, unplanned_wait DOUBLE"
)


def _compute_daily_curves(weekly_pattern: DataFrame) -> DataFrame:
    """Compute each park's opening hour (``opens_at``) and 24-hour ``curve`` of waits relative to their mean.

    Hours with few readings are smoothed towards the peak value, so a plan does not benefit from running past closing
    time. The opening hour is inferred as the hour that minimizes the total forward offset (mod 24) to all readings.
    """
    ride_window = Window.partitionBy(*RIDE_KEY)
    total_wait = col("readings") * col("mean_wait")
    factor = (F.sum(total_wait) + 1) / expr("sum(readings * level) + 1")
    total_offset_sql = "aggregate(map_keys(hours), 0L, (total, hour) -> total + hours[hour].seen * pmod(hour - start, 24))"
    smoothed_factor_sql = "coalesce((hours[hour].seen * hours[hour].factor + doubt * peak) / (hours[hour].seen + doubt), peak)"
    return (
        weekly_pattern.withColumn(
            "level",
            F.sum(total_wait).over(ride_window) / F.sum("readings").over(ride_window),
        )
        .groupBy("park_id", "local_hour")
        .agg(F.sum("readings").alias("seen"), factor.alias("factor"))
        .groupBy("park_id")
        .agg(
            expr(
                "map_from_entries(collect_list(struct(local_hour, struct(seen, factor)))) AS hours"
            ),
            F.max("factor").alias("peak"),
            (F.max("seen") * _LOW_CONFIDENCE_SHARE).alias("doubt"),
        )
        .selectExpr(
            "park_id",
            f"array_min(transform(map_keys(hours), start -> struct({total_offset_sql} AS ahead, start))).start AS opens_at",
            f"transform(sequence(0, 23), hour -> {smoothed_factor_sql}) AS curve",
        )
    )


def estimate_hourly_waits(readings: DataFrame, parks: DataFrame) -> DataFrame:
    """Return ``opens_at`` and 24 expected hourly ``waits`` for each ride and local weekday on which it operated.

    Polling has gaps, so each hourly mean is smoothed towards the park's daily curve, scaled to the ride and weekday.
    """
    weekly_pattern = checkpoint(
        compute_weekly_pattern(
            with_zone_or_utc(filter_valid_waits(readings, *RIDE_KEY), parks)
        )
    )
    ride_days = (
        null_safe_join(
            weekly_pattern, _compute_daily_curves(weekly_pattern), ["park_id"]
        )
        .groupBy(*RIDE_KEY, "weekday", "opens_at")
        .agg(
            first("curve").alias("curve"),
            expr(
                "sum(readings * mean_wait) / sum(readings * curve[local_hour]) AS level"
            ),
            expr(
                "map_from_entries(collect_list(struct(local_hour, struct(readings, mean_wait)))) AS seen"
            ),
        )
    )
    smoothed_wait_sql = (
        f"(zeroifnull(seen[hour].readings * seen[hour].mean_wait) + {_PRIOR_READINGS} * level * factor)"
        f" / (zeroifnull(seen[hour].readings) + {_PRIOR_READINGS})"
    )
    waits = expr(f"transform(curve, (factor, hour) -> {smoothed_wait_sql})")
    return ride_days.select(*RIDE_KEY, "weekday", "opens_at", waits.alias("waits"))


def _hour(minutes_since_midnight: np.ndarray | float) -> np.ndarray:
    return np.int64(minutes_since_midnight // 60 % 24)


def _queueing(waits: np.ndarray, orders: np.ndarray, start: float) -> np.ndarray:
    """Simulate the wait at each stop for each row of ``orders``, beginning ``start`` minutes after midnight.

    ``waits`` has one row per ride and one column per hour.
    """
    arrival_times = np.full(len(orders), float(start))
    stop_waits = np.empty(orders.shape)
    for stop in range(orders.shape[1]):
        stop_waits[:, stop] = waits[orders[:, stop], _hour(arrival_times)]
        arrival_times += stop_waits[:, stop] + MINUTES_BETWEEN_QUEUES
    return stop_waits


def _greedy_order(waits: np.ndarray, start: float) -> np.ndarray:
    """Build an order by repeatedly choosing the unvisited ride whose current wait is furthest below its mean."""
    candidates_by_hour = [
        iter(rides)
        for rides in np.argsort(waits.T - waits.mean(axis=1), kind="stable").tolist()
    ]
    order, arrival_time = {}, start
    while len(order) < len(waits):
        ride = next(
            ride
            for ride in candidates_by_hour[_hour(arrival_time)]
            if ride not in order
        )
        order[ride] = arrival_time
        arrival_time += waits[ride, _hour(arrival_time)] + MINUTES_BETWEEN_QUEUES
    return np.array(list(order))


def _generate_search_moves(size: int) -> np.ndarray:
    """Return all permutations that relocate one stop or swap two, with the identity permutation first."""
    moves = set()
    for i, j in product(range(size), repeat=2):
        relocated = list(range(size))
        swapped = list(range(size))
        relocated.insert(j, relocated.pop(i))
        swapped[i], swapped[j] = j, i
        moves |= {tuple(relocated), tuple(swapped)}
    return np.array(sorted(moves))


def _refine_by_local_search(
    waits: np.ndarray, order: np.ndarray, start: float
) -> np.ndarray:
    """Relocate or swap stops within a sliding window until no move reduces the window's total wait."""
    order, size, step = (
        order.copy(),
        min(_SEARCH_WINDOW_SIZE, len(order)),
        _SEARCH_WINDOW_SIZE // 3,
    )
    moves = _generate_search_moves(size)
    arrival_time = start
    last_offset = len(order) - size
    for offset in [*range(0, last_offset, step), last_offset]:
        window = order[offset : offset + size]
        while True:
            stop_waits = _queueing(waits, window[moves], arrival_time)
            totals = stop_waits.sum(axis=1)
            if np.isclose(totals.min(), totals[0]):
                break
            window[:] = window[moves[totals.argmin()]]
        arrival_time += (
            stop_waits[0, : min(step, last_offset - offset)] + MINUTES_BETWEEN_QUEUES
        ).sum()
    return order


def find_best_order(waits: np.ndarray, opens_at: int) -> np.ndarray:
    """Return the order with the lowest total wait among the input order, the greedy order and their refinements."""
    start = opens_at * 60
    initial_orders = [np.arange(len(waits)), _greedy_order(waits, start)]
    orders = np.stack(
        [
            *initial_orders,
            *(_refine_by_local_search(waits, order, start) for order in initial_orders),
        ]
    )
    return orders[_queueing(waits, orders, start).sum(axis=1).argmin()]


def _plan_visit(rides: pd.DataFrame) -> pd.DataFrame:
    rides = rides.sort_values("ride_id")
    waits = np.stack(rides["waits"])
    opens_at = rides["opens_at"].iloc[0]
    order = find_best_order(waits, opens_at)
    planned_waits, baseline_waits = _queueing(
        waits, np.stack([order, np.arange(len(order))]), opens_at * 60
    )
    arrival_offsets = np.cumsum([0.0, *(planned_waits[:-1] + MINUTES_BETWEEN_QUEUES)])
    return rides.iloc[order][[*_VISIT_KEY, "ride_id"]].assign(
        position=np.arange(1, len(order) + 1),
        arrival_local=[
            f"{_hour(minute):02}:{int(minute % 60):02}"
            for minute in arrival_offsets + opens_at * 60
        ],
        minutes_after_opening=arrival_offsets,
        expected_wait=planned_waits,
        planned_wait=planned_waits.sum(),
        unplanned_wait=baseline_waits.sum(),
    )


def plan_visits(readings: DataFrame, parks: DataFrame) -> DataFrame:
    """Build one continuous itinerary per park and local weekday, with a ``position`` for every ride that operated.

    ``planned_wait`` is the total expected wait, and ``unplanned_wait`` is the baseline total in ride id order.
    """
    rides = estimate_hourly_waits(readings, parks)
    # The data is small but CPU-intensive: without an explicit repartition, Spark would plan all visits in one task.
    repartitioned = rides.repartition(
        rides.sparkSession.sparkContext.defaultParallelism, *_VISIT_KEY
    )
    return repartitioned.groupBy(*_VISIT_KEY).applyInPandas(_plan_visit, _PLAN_SCHEMA)


@job
def ride_visit_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a ride order for each park and weekday."""
    return plan_visits(
        *(
            read_dataset(spark, data_dir, name)
            for name in ("ride_history", "park_history")
        )
    )
