"""Test that summary tables update incrementally and approximate aggregates stay within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import expr, lit

from ridelake.plans.gold import sketches, summaries
from ridelake.plans.gold.duckdb_sql import (
    DISTINCT_RIDES,
    LONG_WAITS_PER_PARK,
    SORTED_WAITS_PER_PARK,
)
from ridelake.sources.day_table import DayTable
from tests.support import at, make_dataframe, reading, ride, run_sql, snapshot, values


def test_hourly_waits_update_is_idempotent_and_preserves_older_partitions(
    spark, tmp_path
):
    table = DayTable(spark, str(tmp_path), summaries.HOURLY_LAYOUT)
    history_df = make_dataframe(
        spark, "ride_history", [reading(at(), wait=1), reading(at(days=1), wait=10)]
    )
    bronze_df = make_dataframe(
        spark,
        "bronze_queue",
        [snapshot(1, at(minutes, days=1), [ride(1, 50)]) for minutes in (0, 5, 60)],
    )

    def read_hourly_rows():
        return values(
            summaries.read_hourly_waits(table),
            "hour_start",
            "readings",
            "mean_wait",
            "long_readings",
        )

    summaries.build_hourly_waits(history_df, table)
    initial_rows = read_hourly_rows()
    first_day_folders = table.folders({at().date()})
    for _ in range(2):
        summaries.update_hourly_waits(bronze_df, table)
        assert read_hourly_rows() == [
            (at(), 1, 1, 0),
            (at(days=1), 2, 30, 1),
            (at(60, days=1), 1, 50, 1),
        ]
    assert table.folders({at().date()}) == first_day_folders
    summaries.build_hourly_waits(history_df, table)
    assert read_hourly_rows() == initial_rows


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_exact_query(query, data_dir):
    return [
        tuple(row.values())
        for row in run_sql(f"{query} ORDER BY ALL", data_dir).to_pylist()
    ]


def test_approx_quantiles_are_observed_waits_within_rank_error(spark, data_dir):
    waits_by_park = run_exact_query(SORTED_WAITS_PER_PARK, data_dir)
    for (*park_id_and_count, p50, p90, p99), (park_id, waits) in zip(
        values(sketches.approx_wait_quantiles(spark, data_dir)),
        waits_by_park,
        strict=True,
    ):
        assert park_id_and_count == [park_id, len(waits)]
        for quantile, estimate in ((0.5, p50), (0.9, p90), (0.99, p99)):
            assert estimate in waits
            assert bisect_left(waits, estimate) <= (quantile + 0.005) * len(waits) + 1
            assert bisect_right(waits, estimate) >= (quantile - 0.005) * len(waits) - 1


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_rows = run_exact_query(DISTINCT_RIDES, data_dir)
    for actual, expected in zip(
        values(sketches.approx_distinct_rides(spark, data_dir)), exact_rows, strict=True
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def assert_heavy_hitters(heavy_hitters_df, exact_counts):
    total = sum(exact_counts.values())
    actual = values(heavy_hitters_df)
    assert {park for park, count in exact_counts.items() if count > 0.01 * total} <= {
        park for park, *_ in actual
    }
    for park_id, estimate, reported_total in actual:
        assert reported_total == total
        assert (
            exact_counts[park_id]
            >= 0.005 * total
            >= abs(estimate - exact_counts[park_id])
        )


def test_finds_all_heavy_hitter_parks(spark, data_dir):
    exact_counts = run_exact_query(LONG_WAITS_PER_PARK, data_dir)
    assert_heavy_hitters(
        sketches.approx_long_wait_leaders(spark, data_dir), dict(exact_counts)
    )


def test_finds_heavy_hitters_when_park_cardinality_far_exceeds_sketch_size(spark):
    park_id_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 96 = 1 THEN -2 WHEN id % 210 = 2 THEN -3 ELSE id END"
    readings_df = spark.range(0, 300_000, numPartitions=8).select(
        expr(park_id_expr).alias("park_id"),
        expr("timestamp_seconds(id * 10) AS timestamp"),
        lit(True).alias("is_open"),
        lit(60).alias("wait_time"),
    )
    assert_heavy_hitters(
        sketches.find_long_wait_heavy_hitters(readings_df),
        dict(values(readings_df.groupBy("park_id").count())),
    )
