"""Test the generic operators against brute-force reference implementations."""

import math
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, timestamp_seconds

from ridelake.functions.clock import MINUTE
from ridelake.operators.components import with_component
from ridelake.operators.id_sets import build_id_bitmaps, bitmap_cardinality
from ridelake.operators.keyed import greatest_per_key, null_safe_join
from ridelake.operators.proximity import cluster_by_distance, find_nearest_neighbours
from ridelake.operators.timeline import (
    join_as_of,
    merge_intervals,
    with_bounded_window,
    with_running_aggregates,
)
from tests.support import values


def minutes_near_midnights(rng, count):
    """Generate epoch minutes near midnight, including pre-epoch values and multi-day gaps."""
    return [
        rng.choice([-1, 0, 1, 5]) * 1440 + rng.randint(-40, 40) for _ in range(count)
    ]


@pytest.fixture(scope="module")
def events():
    rng = Random(1)
    return [
        (rng.choice([1, 1, 2]), minute, rng.randint(1, 99))
        for minute in minutes_near_midnights(rng, 300)
    ]


def timed(spark, rows, schema):
    return spark.createDataFrame(rows, schema).withColumn(
        "time", expr("timestamp_seconds(minute * 60)")
    )


def test_greatest_per_key_keeps_whole_row_and_ranks_nulls_lowest(spark):
    rows = [(1, 2, None), (1, 1, "z"), (None, None, "ｚ"), (None, None, "𝄞")]
    df = spark.createDataFrame(rows, "k INT, a INT, b STRING")
    assert values(greatest_per_key(df, ["k"], ["a", "b"])) == [
        (None, None, "𝄞"),
        (1, 2, None),
    ]


def test_null_safe_join_matches_null_to_null_but_not_zero(spark):
    df = spark.createDataFrame([(None,), (0,)], "k INT")
    lookup_df = spark.createDataFrame([(None, 5)], "k INT, v INT")
    assert values(null_safe_join(df, lookup_df, ["k"], "left")) == [
        (None, 5),
        (0, None),
    ]


def test_bitmap_cardinality_counts_distinct_ids(spark):
    ids = [*range(-70, 70), 63, 64, 2**40, 2**63 - 1, -(2**63), None]
    df = spark.createDataFrame(
        [(1, id_) for id_ in ids] + [(2, None)], "key INT, id BIGINT"
    )
    bitmaps_df = build_id_bitmaps(
        df, ["key"], "id", {"any": lit(True), "negative": col("id") < 0}
    )
    counts_df = bitmaps_df.groupBy("key").agg(
        bitmap_cardinality("any"), bitmap_cardinality("negative")
    )
    assert values(counts_df) == [(1, 143, 71), (2, 0, 0)]


def test_bounded_window_spans_day_boundaries(spark, events):
    df = with_bounded_window(
        timed(spark, events, "key INT, minute INT, value INT"),
        ["key"],
        "time",
        lambda window: {
            "total": F.sum("value").over(window.rangeBetween(-15 * MINUTE, 10 * MINUTE))
        },
        before=15 * MINUTE,
        after=10 * MINUTE,
    )
    assert values(df, "key", "minute", "total") == sorted(
        (
            key,
            minute,
            sum(v for k, m, v in events if k == key and -15 <= m - minute <= 10),
        )
        for key, minute, _ in events
    )


@pytest.mark.parametrize(
    ("exclusive", "backwards"),
    [(False, False), (True, False), (False, True), (True, True)],
)
def test_running_totals_cover_full_history(spark, events, exclusive, backwards):
    def compute_total(key, minute):
        offset_values = (
            (m - minute if backwards else minute - m, value)
            for k, m, value in events
            if k == key
        )
        return (
            sum(value for offset, value in offset_values if offset >= exclusive) or None
        )

    df = timed(spark, events, "key INT, minute INT, value INT")
    aggregates = {"total": (F.sum, col("value"))}
    df = with_running_aggregates(
        df, ["key"], "time", aggregates, exclusive=exclusive, backwards=backwards
    )
    expected = sorted(
        (key, minute, compute_total(key, minute)) for key, minute, _ in events
    )
    assert values(df, "key", "minute", "total") == expected


@pytest.mark.parametrize("seconds_per_step", [3600, 60, 7])
def test_as_of_join_matches_latest_event_at_or_before_each_row(
    spark, events, seconds_per_step
):
    rng = Random(2)
    left_rows = [
        (row_id, rng.choice([1, 2, 3, None]), m)
        for row_id, m in enumerate(minutes_near_midnights(rng, 200))
    ]
    left_rows += [(200, 1, 3 * 1440), (201, 1, -9999)]
    timestamp = timestamp_seconds(col("step") * seconds_per_step)
    right_df = spark.createDataFrame(
        [*events, (None, -9999, 1)], "key INT, step INT, value INT"
    )
    left_df = spark.createDataFrame(left_rows, "row INT, key INT, step INT").withColumn(
        "time", timestamp
    )
    joined_df = join_as_of(
        left_df,
        right_df.select("key", timestamp.alias("since"), "value"),
        ["key"],
        "time",
        "since",
    )
    assert values(joined_df, "row", "value") == [
        (
            row_id,
            max(
                ((m, v) for k, m, v in events if k == key and m <= minute),
                default=(None, None),
            )[1],
        )
        for row_id, key, minute in left_rows
    ]


def test_merges_intervals_across_multiple_days(spark):
    rng = Random(3)
    intervals = [
        (start, start + rng.choice([0, 0, 1, 3]))
        for start in minutes_near_midnights(rng, 60)
    ]
    intervals += [
        (1450, 4 * 1440),
        (10 * 1440 - 3, 10 * 1440 - 3),
        (10 * 1440 + 2, 10 * 1440 + 2),
    ]
    expected = []
    for start, end in sorted(intervals):
        if expected and start - expected[-1][1] <= 5:
            expected[-1] = (
                expected[-1][0],
                max(expected[-1][1], end),
                expected[-1][2] + 1,
            )
        else:
            expected.append((start, end, 1))

    intervals_df = spark.createDataFrame(intervals, "a INT, b INT").selectExpr(
        "1 AS key",
        "timestamp_seconds(a * 60) AS start",
        "timestamp_seconds(b * 60) AS end",
        "1 AS parts",
    )
    merged_df = merge_intervals(
        intervals_df, ["key"], "start", "end", {"parts": F.sum}, 5 * MINUTE
    )
    assert (
        values(
            merged_df.selectExpr(
                "unix_seconds(start) / 60", "unix_seconds(end) / 60", "parts"
            )
        )
        == expected
    )


def brute_force_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return sorted((node, min(component)) for node, component in components.items())


def test_connected_components_handle_path_and_star_graphs_per_scope(spark):
    nodes = Random(4).sample(range(-50, 250), 300)
    path, (hub, *spokes) = nodes[:200], nodes[200:290]
    edges = [
        *zip(path, path[1:], strict=False),
        *((hub, spoke) for spoke in spokes),
        (nodes[-1], nodes[-1]),
    ]
    components_df = with_component(
        spark.createDataFrame(
            [(scope, node) for scope in (1, 2) for node in nodes], "scope INT, node INT"
        ),
        spark.createDataFrame(
            [(1, *edge) for edge in edges], "scope INT, a INT, b INT"
        ),
        "node",
        "least",
        scope=["scope"],
    )
    expected = [
        (scope, *row)
        for scope, scope_edges in ((1, edges), (2, []))
        for row in brute_force_components(nodes, scope_edges)
    ]
    assert values(components_df, "scope", "node", "least") == expected


@pytest.fixture(scope="module")
def places():
    """Return sparse points near a pole and the antimeridian, dense clusters about 5 km apart, and duplicate points."""
    rng = Random(5)

    def sample_near(latitude, longitude, spread, count):
        jittered = (
            (latitude - rng.random() * spread, longitude + rng.random() * spread)
            for _ in range(count)
        )
        return [(lat, (lon + 180) % 360 - 180) for lat, lon in jittered]

    polar = [(90 - rng.random() / 5, rng.uniform(-180, 180)) for _ in range(30)]
    clustered = [
        point
        for lat in (48, 48.0457, 48.0920)
        for point in sample_near(lat, 2, 0.001, 70)
    ]
    points = [
        *polar,
        *sample_near(10, 179.8, 0.4, 80),
        *sample_near(-30, 20, 4, 40),
        *clustered,
        *[(5.0, 5.0)] * 30,
    ]
    return dict(zip(rng.sample(range(1000), len(points)), points, strict=True))


def haversine_km(point_a, point_b):
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*point_a, *point_b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    return (
        2 * 6371 * math.asin(math.sqrt(math.sin((lat_a - lat_b) / 2) ** 2 + lon_term))
    )


def make_coordinates_df(spark, places):
    rows = [(place_id, *point) for place_id, point in places.items()]
    return spark.createDataFrame(rows, "id INT, latitude DOUBLE, longitude DOUBLE")


def test_nearest_neighbours_match_brute_force_at_any_density(spark, places):
    expected = []
    for src in sorted(places):
        neighbours = sorted(
            (haversine_km(places[src], places[dst]), dst)
            for dst in places
            if dst != src
        )
        expected += [
            (src, rank, dst, km)
            for rank, (km, dst) in enumerate(neighbours[:3], start=1)
            if km <= 50
        ]
    actual = values(find_nearest_neighbours(make_coordinates_df(spark, places), 3, 50))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-8
    )


def test_distance_clusters_match_brute_force_at_any_density(spark, places):
    edges = [
        pair
        for pair in combinations(places, 2)
        if haversine_km(*map(places.get, pair)) <= 5
    ]
    assert values(
        cluster_by_distance(make_coordinates_df(spark, places), 5)
    ) == brute_force_components(places, edges)
