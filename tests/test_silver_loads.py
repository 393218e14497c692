"""Test what each load strategy changes and preserves in the silver tables. The invalid values are synthetic."""

import json
from datetime import UTC, datetime, timedelta

import pytest

from ridelake.errors import DataQualityError
from ridelake.plans.bronze.tables import set_up_bronze
from ridelake.plans.silver.incremental import (
    backfill,
    load_after_watermark,
    load_new_uploads,
)
from ridelake.plans.silver.merge import merge_with_lookback, upsert_rows
from ridelake.plans.silver.recovery import stopping_before_commit
from ridelake.plans.silver.refresh import publish, refresh_all
from ridelake.plans.silver.tables import create_parks_table
from ridelake.plans.silver.transform import PARKS_TRANSFORM, QUEUE_TRANSFORM
from ridelake.plans.silver.upkeep import compact_table
from tests.support import (
    at,
    partition_values,
    make_dataframe,
    ride,
    snapshot,
    upload,
    values,
)

BAD_RIDE = ride(9, "n/a")
FIRST_DAY = {at().date()}


@pytest.fixture
def bronze(spark):
    return lambda *snapshots: make_dataframe(spark, "bronze_queue", snapshots)


@pytest.fixture
def stored(bronze, queue_table):
    """Return a table with one snapshot on the first day and three on the second; the latest sets the watermark."""
    bronze_df = bronze(
        snapshot(1, at(), [ride(1)]),
        snapshot(1, at(-61, days=1), [ride(1)]),
        snapshot(1, at(days=1), [ride(1), ride(1), ride(2)]),
        snapshot(2, at(days=1), [ride(1)]),
    )
    publish(QUEUE_TRANSFORM.apply(bronze_df), queue_table)
    return queue_table


def waits(table):
    """Return wait times ordered by timestamp, park ID and ride ID."""
    return [
        row[-1]
        for row in values(table.read(), "timestamp", "park_id", "ride_id", "wait_time")
    ]


def test_transform_flattens_top_level_and_land_rides(bronze):
    lands = [
        {"id": "3", "name": "Docks", "rides": [ride(2, 46, is_open="FALSE"), None]},
        {"id": 4},
        None,
        5,
    ]
    valid_df = QUEUE_TRANSFORM.good_rows(
        bronze(
            snapshot(
                1,
                at(),
                [ride(1, "15", last_updated="2025-03-30T14:00:00+02:00")],
                lands=json.dumps(lands),
            ),
            snapshot(2, at(), ride(1)),
        )
    )
    assert values(valid_df) == [
        (at(), 1, None, "General", 1, "Ride 1", True, 15, "Short", at()),
        (at(), 1, 3, "Docks", None, None, None, None, "Unknown", None),
        (at(), 1, 3, "Docks", 2, "Ride 2", False, 46, "Long", None),
    ]


def test_transform_categorizes_wait_times(bronze):
    categories = {
        None: "Unknown",
        -1: "Short",
        0: "None",
        15: "Short",
        16: "Medium",
        45: "Medium",
        46: "Long",
    }
    valid_df = QUEUE_TRANSFORM.good_rows(
        bronze(snapshot(1, at(), [ride(1, wait) for wait in categories]))
    )
    assert dict(values(valid_df, "wait_time", "wait_time_category")) == categories


def test_refresh_overwrites_table_and_quarantines_invalid_rows_with_raw_values(
    bronze, stored
):
    bronze_df = bronze(
        snapshot(1, at(days=5), [ride(1, 7), BAD_RIDE]),
        snapshot(1, at(), [ride(8)], hour="25"),
    )
    result = publish(QUEUE_TRANSFORM.apply(bronze_df), stored)
    assert (result.rows, result.quarantined, waits(stored)) == (1, 2, [7])
    assert values(
        stored.quarantine(), "ride_id", "raw_values.timestamp", "raw_values.wait_time"
    ) == [
        (8, "2025/03/30/25/00", None),
        (9, None, "n/a"),
    ]


def test_strict_refresh_raises_and_preserves_existing_table(bronze, stored):
    folders_before = stored.folders()
    with pytest.raises(DataQualityError, match="n/a"):
        publish(
            QUEUE_TRANSFORM.apply(bronze(snapshot(1, at(), [ride(1), BAD_RIDE]))),
            stored,
            strict=True,
        )
    assert stored.folders() == folders_before


def test_each_parks_load_has_single_processing_timestamp(spark):
    parks = [
        {"id": 1, "latitude": "1.5", "longitude": 2, "timezone": ""},
        {"id": 2, "latitude": 1},
        {"latitude": ""},
    ]
    bronze_rows = [
        {"id": 5, "parks": json.dumps(parks), **partition_values(at(minutes))}
        for minutes in (0, 5, 10)
    ]
    table = create_parks_table(spark)
    start_time = datetime.now(UTC)
    publish(
        PARKS_TRANSFORM.apply(make_dataframe(spark, "bronze_parks", bronze_rows[:2])),
        table,
    )
    load_after_watermark(
        make_dataframe(spark, "bronze_parks", bronze_rows), PARKS_TRANSFORM, table
    )

    (first_time, first_count), (second_time, second_count) = values(
        table.read().groupBy("processed_at").count()
    )
    assert start_time < first_time < second_time < datetime.now(UTC)
    assert (first_count, second_count, table.quarantine().count()) == (4, 2, 3)
    flags = values(table.read(), "park_id", "has_coordinates", "has_timezone")
    assert set(flags) == {(1, True, True), (2, False, False)}


def test_refresh_all_publishes_tables_in_order_until_first_failure(
    spark, lake, lake_root, warehouse
):
    def get_row_counts():
        table_names = (warehouse.silver_queue, warehouse.silver_parks)
        return [
            spark.table(f"{warehouse.silver_namespace}.{name}").count()
            for name in table_names
        ]

    def upload_sources(minutes, ride_record, park_record):
        upload(
            lake_root,
            at(minutes),
            "park_1.json",
            {"park_id": 1, "rides": [ride_record]},
        )
        upload(
            lake_root,
            at(minutes),
            "parks_list.json",
            {"id": 5, "parks": [park_record]},
            source="parks_metadata",
        )

    set_up_bronze(lake, warehouse.raw_namespace)
    upload_sources(0, ride(1), {"id": 1})
    reports = refresh_all(spark, warehouse, strict=True)
    assert [report[1:] for report in reports] == [
        ("queue_times_cleaned", 1, 0, 1, 0),
        ("parks_metadata_cleaned", 1, 0, 1, 0),
    ]

    for ride_record, park_record, expected_counts in (
        (BAD_RIDE, {"id": 1}, [1, 1]),
        (ride(1), {"id": "n/a"}, [2, 1]),
    ):
        upload_sources(5, ride_record, park_record)
        with pytest.raises(DataQualityError):
            refresh_all(spark, warehouse, strict=True)
        assert get_row_counts() == expected_counts


def test_incremental_load_appends_only_rows_after_watermark(bronze, stored):
    bronze_df = bronze(
        snapshot(3, at(days=1), [ride(1, 6)]),
        snapshot(1, at(1, days=1), [ride(1, 7), BAD_RIDE], minute="1"),
        snapshot(1, at(2, days=1), [BAD_RIDE]),
    )
    folders_before = stored.folders()
    assert load_after_watermark(bronze_df, QUEUE_TRANSFORM, stored) == (
        at(days=1),
        1,
        2,
    )
    assert load_after_watermark(bronze_df, QUEUE_TRANSFORM, stored) == (
        at(1, days=1),
        0,
        1,
    )
    assert (waits(stored), stored.quarantine().count()) == ([5] * 6 + [7], 2)
    assert set(folders_before) < set(stored.folders())


def test_late_data_merge_replaces_whole_snapshots_within_lookback(bronze, stored):
    bronze_df = bronze(
        snapshot(1, at(-61, days=1), [ride(1, 6)]),
        snapshot(None, at(-60, days=1), [ride(1, 7), BAD_RIDE]),
        snapshot(1, at(days=1), []),
    )
    first_day_folders = stored.folders(FIRST_DAY)
    for _ in range(2):
        merge_with_lookback(bronze_df, stored)
        assert (waits(stored), stored.quarantine().count()) == ([5, 5, 7, 5], 1)
    merge_with_lookback(bronze_df, stored, timedelta(minutes=61))
    assert waits(stored) == [5, 6, 7, 5]
    assert stored.folders(FIRST_DAY) == first_day_folders


def test_repeated_merges_stop_rewriting_data_outside_lookback(bronze, queue_table):
    snapshots = [
        snapshot(1, at(minutes), [ride(1, minutes)]) for minutes in (0, 5, 10, 15)
    ]
    for count in (2, 3, 4):
        folders_before = queue_table.folders()
        merge_with_lookback(bronze(*snapshots[:count]), queue_table, timedelta(0))
    assert waits(queue_table) == [0, 5, 10, 15]
    assert values(
        queue_table.scan(set(folders_before) & set(queue_table.folders())), "wait_time"
    ) == [(0,)]


def test_merge_that_empties_latest_snapshot_does_not_rewind_lookback_window(
    bronze, queue_table
):
    publish(
        QUEUE_TRANSFORM.apply(
            bronze(snapshot(1, at(), [ride(1)]), snapshot(1, at(90), [ride(1)]))
        ),
        queue_table,
    )
    for _ in range(2):
        merge_with_lookback(
            bronze(snapshot(1, at(), [ride(1, 6)]), snapshot(1, at(90), [])),
            queue_table,
        )
        assert waits(queue_table) == [5]


def test_upsert_updates_all_matched_rows_without_deleting(bronze, stored):
    bronze_df = bronze(
        snapshot(1, at(days=1), [ride(1, 9)]),
        snapshot(
            1,
            at(days=1),
            [ride(1, 6), ride(3, 7), ride(3, 7)],
            uploaded_at=at(1, days=1),
        ),
    )
    folders_before = stored.folders()
    first_day_folders = stored.folders(FIRST_DAY)
    with pytest.raises(DataQualityError, match="2 source rows"):
        upsert_rows(bronze_df, stored, strict=True)
    assert stored.folders() == folders_before

    for expected_counts in ((2, 1), (3, 0)):
        assert upsert_rows(bronze_df, stored)[:2] == expected_counts
        assert waits(stored) == [5, 5, 6, 6, 5, 7, 5]
    assert stored.folders(FIRST_DAY) == first_day_folders


def test_strict_upsert_accepts_unmatched_duplicates(bronze, stored):
    assert upsert_rows(
        bronze(snapshot(1, at(), [ride(1), ride(3), ride(3)])), stored, strict=True
    )[:2] == (1, 1)


def test_backfill_rebuilds_only_partitions_in_date_range(bronze, stored):
    bronze_df = bronze(
        *(snapshot(1, at(days=day), [ride(1, 10 + day), BAD_RIDE]) for day in (0, 2, 3))
    )
    first_day_folders = stored.folders(FIRST_DAY)
    for _ in range(2):
        backfill(
            bronze_df, QUEUE_TRANSFORM, stored, at(days=1).date(), at(days=2).date()
        )
        assert (waits(stored), stored.quarantine().count()) == ([5, 12], 1)
    assert stored.folders(FIRST_DAY) == first_day_folders


def test_backfill_does_not_duplicate_quarantined_rows_with_invalid_timestamp(
    bronze, queue_table
):
    bronze_df = bronze(snapshot(1, at(), [ride(1)], hour="25"))
    publish(QUEUE_TRANSFORM.apply(bronze_df), queue_table)
    backfill(bronze_df, QUEUE_TRANSFORM, queue_table, at().date(), at().date())
    assert queue_table.quarantine().count() == 1


def test_load_new_uploads_recovers_from_failures_and_loads_late_snapshots(
    bronze, queue_table
):
    bronze_df = bronze(
        snapshot(1, at(5), [ride(1, 2), BAD_RIDE]),
        snapshot(1, at(), [ride(1, 1), ride(1, 1), BAD_RIDE], uploaded_at=at(days=3)),
    )
    for cutoff in (at(5), at(days=3)):
        with stopping_before_commit(queue_table) as failing_table:
            load_new_uploads(bronze_df, QUEUE_TRANSFORM, failing_table, cutoff)
        assert (
            load_new_uploads(
                bronze_df, QUEUE_TRANSFORM, queue_table, cutoff
            ).quarantined
            == 1
        )
        assert (
            load_new_uploads(bronze_df, QUEUE_TRANSFORM, queue_table, cutoff).folders
            == []
        )
    assert len(queue_table.unused_folders()) == len(queue_table.folders()) == 4

    assert compact_table(queue_table) == FIRST_DAY
    assert (
        waits(queue_table),
        queue_table.quarantine().count(),
        len(queue_table.folders()),
    ) == ([1, 1, 2], 2, 2)
    assert compact_table(queue_table) == set()
