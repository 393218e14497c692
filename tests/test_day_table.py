"""Tests that ``DayTable`` commits atomically and rewrites only the affected data."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from ridelake.errors import CommitConflict
from ridelake.functions.clock import MINUTE, TimeRange
from ridelake.sources.catalog import ensure_namespace, register_partitions
from ridelake.sources.datasets import SCHEMAS
from ridelake.sources.day_table import DayRange, DayTable, TableLayout, JobProgress
from ridelake.sources.workspace import generate_unique_name
from tests.support import at, get_file_mtimes, make_dataframe, reading, settings, values


@pytest.fixture
def table(spark, tmp_path):
    return DayTable(
        spark,
        str(tmp_path),
        TableLayout(SCHEMAS["ride_history"], "timestamp", cluster_by=("ride_id",)),
    )


@pytest.fixture
def on_days(spark):
    """Return a factory for DataFrames with one reading per given day, all with the given wait time."""
    return lambda wait, *days: make_dataframe(
        spark, "ride_history", [reading(at(days=day), wait=wait) for day in days]
    )


def waits(df):
    return [wait for _, wait in values(df, "timestamp", "wait_time")]


def test_new_table_is_empty(table):
    assert table.read().columns == table.layout.columns
    assert (table.read().count(), table.quarantine().count(), table.watermark()) == (
        0,
        0,
        None,
    )


def test_writes_are_not_visible_until_commit(table, on_days):
    table.replace(on_days(1, 0, 1))
    write_result = table.write(on_days(2, 1, 2))
    assert waits(table.read()) == [1, 1]
    table.commit(write_result.folders, table.folders())
    assert waits(table.read()) == [2, 2]
    assert table.watermark() == at(days=2)


def test_reads_are_snapshot_isolated(table, on_days, tmp_path):
    table.replace(on_days(1, 0, 1))
    snapshot_df = table.read()
    mtimes = get_file_mtimes(tmp_path)
    table.replace(on_days(2, 1))
    assert waits(snapshot_df) == [1, 1]
    assert mtimes.items() <= get_file_mtimes(tmp_path).items()
    assert len(table.unused_folders()) == 2


def test_replace_overwrites_entire_day_range_and_preserves_other_partitions(
    table, on_days
):
    table.replace(on_days(1, 0, 1, 2))
    first_day_folders = table.folders({at().date()})
    table.replace(on_days(2, 2), DayRange(at(days=1).date(), at(days=2).date()))
    assert waits(table.read()) == [1, 2]
    assert table.folders({at().date()}) == first_day_folders


def test_time_range_delete_rewrites_only_overlapping_loads(spark, table):
    loads = [
        [reading(at(minutes), wait=minutes) for minutes in load]
        for load in ([0], [5, 10], [15], [20])
    ]
    first, second, third, last = (
        table.append(make_dataframe(spark, "ride_history", load)).folders
        for load in loads
    )
    pending_delete = table.without_period(TimeRange(at(10), at(20)))
    assert (set(pending_delete.replaced), waits(table.read())) == (
        {*second, *third},
        [0, 5, 10, 15, 20],
    )
    table.commit(pending_delete.remainder, pending_delete.replaced)
    assert waits(table.read()) == [0, 5, 20]
    assert {*first, *last} < set(table.folders())


def test_merge_combines_only_overlapping_partitions(table, on_days):
    table.replace(on_days(1, 0, 1))
    table.merge(
        on_days(2, 1, 2),
        lambda target, source: target.union(source).replace(
            {1: 10, 2: 20}, subset="wait_time"
        ),
    )
    assert waits(table.read()) == [1, 10, 20, 2]


def test_stale_writer_raises_commit_conflict(table, on_days):
    table.replace(on_days(1, 0))
    base_folders = table.folders()
    write_result = table.write(on_days(2, 0))
    table.replace(on_days(3, 0))
    with pytest.raises(CommitConflict):
        table.commit(write_result.folders, base_folders)
    assert waits(table.read()) == [3]


def test_append_rejects_duplicate_batch(table, on_days):
    table.append(on_days(1, 0), JobProgress("loader", 4))
    with pytest.raises(CommitConflict):
        table.append(on_days(1, 0), JobProgress("loader", 4))
    assert (waits(table.read()), table.position("loader"), table.position("other")) == (
        [1],
        4,
        None,
    )


def test_position_reflects_latest_commit(table):
    for batch_id in range(20):
        table.commit([], progress=JobProgress("loader", batch_id))
        assert table.position("loader") == batch_id


def test_read_range_prunes_partitions(table, on_days):
    table.replace(on_days(1, 0, 1, 2, 3))
    midnight = at(minutes=12 * 60, days=2)
    df = table.read_range(at(days=1), midnight)
    assert values(df, "timestamp") == [(at(days=1),), (at(days=2),)]
    assert {Path(file).parents[1].name for file in df.inputFiles()} == {
        "dt=2025-03-31",
        "dt=2025-04-01",
    }
    assert table.read_range(at(), at(days=1)).count() == 1


def test_sql_reads_current_files_with_partition_column(spark, table, on_days, tmp_path):
    namespace = generate_unique_name("silver")
    ensure_namespace(spark, namespace, str(tmp_path))
    table.replace(on_days(1, 0, 1))
    for wait in (2, 3, 4):
        previous_relation = register_partitions(table, namespace, "folders")
        table.replace(on_days(wait, 1), {at(days=1).date()})
        df = spark.sql(
            f"SELECT dt, wait_time FROM {register_partitions(table, namespace, 'folders')}"
        )
        assert values(df) == [(at().date(), 1), (at(days=1).date(), wait)]
        assert waits(spark.sql(f"SELECT * FROM {previous_relation}")) == [1, wait - 1]
    assert spark.sql(f"SHOW PARTITIONS {namespace}.folders").count() == 3
    assert len(table.unused_folders()) == 3


def test_read_near_prunes_partitions_and_filters_rows_outside_window(spark, table):
    table.append(
        make_dataframe(
            spark,
            "ride_history",
            [reading(at(m), wait=m) for m in (0, 10, 719, 722, 730, 3000)],
        )
    )
    nearby_df = table.read_near(
        make_dataframe(spark, "ride_history", [reading(at(718))]).select("timestamp"),
        after=5 * MINUTE,
    )
    assert (waits(nearby_df), len(nearby_df.inputFiles())) == ([719, 722], 2)


def test_unpartitioned_write_keeps_parallelism_without_aqe(spark, tmp_path):
    table = DayTable(spark, str(tmp_path), TableLayout("id BIGINT", partition_by=None))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        table.replace(spark.range(0, 1000, numPartitions=8))
    assert len(table.read().inputFiles()) == 8


def test_only_large_partitions_are_split_into_multiple_sorted_files(
    spark, table, on_days
):
    skewed_df = spark.range(0, 40_000, numPartitions=8).selectExpr(
        "timestamp_seconds(IF(id % 5000 = 0, 86400, 0)) AS timestamp",
        "xxhash64(id) AS ride_id",
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}):
        write_result = table.replace(
            skewed_df.unionByName(on_days(1), allowMissingColumns=True)
        )
    large_day_files, small_day_files = (
        [urlparse(file).path for file in table.scan([folder]).inputFiles()]
        for folder in write_result.folders
    )
    assert (write_result.rows, len(small_day_files)) == (40_000, 1)
    assert len(large_day_files) > 2
    for file in large_day_files:
        ride_ids = pq.read_table(file, columns=["ride_id"])["ride_id"].to_pylist()
        assert ride_ids == sorted(ride_ids)
