"""Check that every load mode produces the same tables as a full rebuild. Malformed lines and values are synthetic."""

import pytest

from ridelake.errors import DataQualityError
from ridelake.plans.bronze.compaction import compact_lake
from ridelake.plans.ingest.landing import land
from ridelake.plans.ingest.run import ingest
from ridelake.plans.silver.lake_loads import (
    bad_lines,
    catch_up,
    load_changed_files,
    load_changes,
    rebuild,
)
from ridelake.plans.silver.quarantine import DEFAULT_CORRECTIONS, replay_quarantined
from ridelake.plans.silver.recovery import (
    lake_replace_and_reload,
    stopping_before_commit,
)
from ridelake.plans.silver.upkeep import compact_table
from ridelake.streaming.silver import load_lake_incrementally
from tests.support import (
    at,
    count_requests,
    get_file_mtimes,
    make_dataframe,
    response,
    ride,
    upload,
    values,
    write_datasets,
)

PARK_GROUPS = [{"id": 50, "parks": [{"id": 1}, {"id": 2}]}]


@pytest.fixture
def queue(spark, warehouse):
    return warehouse.steps(spark)[0]


@pytest.fixture
def arrive(lake_root):
    def upload_snapshot(park_id, wait, *extra_lines, time=at()):
        snapshot = {"park_id": park_id, "rides": [ride(1, wait)]}
        return upload(lake_root, time, f"park_{park_id}.json", snapshot, *extra_lines)

    return upload_snapshot


@pytest.fixture
def follow(lake, queue, tmp_path):
    def run_incremental_load():
        load_lake_incrementally(lake, queue, str(tmp_path / "checkpoint"))
        load_changed_files(lake, queue)
        return values(queue.table.read(), "park_id", "wait_time")

    return run_incremental_load


@pytest.fixture
def poll(spark, lake, warehouse):
    return lambda *responses: ingest(
        make_dataframe(spark, "api_responses", responses),
        lake,
        warehouse,
        incremental=True,
    )


def test_load_after_rebuild_is_idempotent_and_detects_overwritten_files(
    lake, warehouse, queue, arrive, follow
):
    arrive(1, 10, "<html>")
    arrive(2, 20)
    file_to_truncate = arrive(3, 30)
    rebuild(lake, warehouse)
    assert follow() == [(1, 10), (2, 20), (3, 30)]
    assert bad_lines(queue.ledger).count() == 1

    arrive(1, 11)
    file_to_truncate.write_text("")
    assert follow() == [(1, 11), (2, 20)]
    assert (bad_lines(queue.ledger).count(), queue.ledger.read().count()) == (0, 3)
    mtimes_before = get_file_mtimes(warehouse.folder)
    follow()
    assert get_file_mtimes(warehouse.folder) == mtimes_before


def test_incremental_load_detects_files_compacted_before_loading(
    lake, queue, arrive, follow
):
    for park_id in (1, 2):
        arrive(park_id, 10)
        follow()
    compact_table(queue.table)
    arrive(2, 20)
    arrive(3, 30)
    compact_lake(lake, at(days=1).date())
    assert load_changed_files(lake, queue).rows_loaded == 2
    arrive(3, 31)
    assert follow() == [(1, 10), (2, 20), (3, 31)]


def test_stream_handles_landing_and_compaction_without_file_listing(
    spark, lake, warehouse, queue, tmp_path
):
    def land_and_load(*responses, before_load=lambda: None):
        land(make_dataframe(spark, "api_responses", responses), lake)
        before_load()
        get_request_counts = count_requests(lake)
        load_lake_incrementally(lake, queue, str(tmp_path / "checkpoint"))
        assert get_request_counts()["children"] == 0
        return values(queue.table.read(), "park_id", "wait_time")

    park_1, park_2, park_1_update, park_3 = (
        response(wait, {"rides": [ride(1, wait)]}, park_id)
        for park_id, wait in [(1, 10), (2, 20), (1, 11), (3, 30)]
    )
    assert land_and_load(
        park_1, park_2, before_load=lambda: rebuild(lake, warehouse)
    ) == [(1, 10), (2, 20)]
    assert land_and_load(park_1_update) == [(1, 11), (2, 20)]
    assert land_and_load(
        park_3, before_load=lambda: compact_lake(lake, at(days=1).date())
    ) == [(1, 11), (2, 20), (3, 30)]


def test_recovers_from_crash_between_table_and_ledger_commits(
    lake, lake_root, queue, arrive
):
    arrive(1, 10)
    partition_dir = arrive(2, 20, time=at(1)).parent
    partition_dir.rename(partition_dir.with_name("minute=tmp"))
    with stopping_before_commit(queue.ledger) as failing_ledger:
        load_changed_files(lake, queue._replace(ledger=failing_ledger))
    load_changed_files(lake, queue)
    assert (
        values(queue.table.read(), "park_id"),
        values(queue.table.quarantine(), "park_id"),
    ) == ([(1,)], [(2,)])
    assert load_changed_files(lake, queue)[2:] == (0, 0, 0, 0)


@pytest.mark.parametrize("load", [rebuild, load_changes, catch_up])
def test_load_preserves_numeric_literals_and_reports_bad_lines(
    lake, lake_root, warehouse, queue, load
):
    lines = [
        '{"rides": [{"name": 12.50}, {"name": 1e3}, {"id": "x"}]}',
        "",
        '{"park_id": "n/a"}\r',
        "{}",
    ]
    upload(lake_root, at(), "a.json", *lines)
    assert load(lake, warehouse)[0][2:] == (2, 1, 1, 1)
    assert values(queue.table.read(), "ride_name") == [("12.50",), ("1e3",)]
    assert values(bad_lines(queue.ledger), "line_no", "line", "problem") == [
        (3, lines[2], "bad_id")
    ]
    count_columns = (
        "line_count",
        "lines_without_rows",
        "rows_loaded",
        "rows_quarantined",
    )
    assert values(queue.ledger.read(), *count_columns) == [(3, 1, 2, 1)]

    upload(lake_root, at(), "a.json", "[1]")
    with pytest.raises(DataQualityError, match="line 1 of .*a.json is bad: not_object"):
        load(lake, warehouse, strict=True)
    assert queue.table.read().count() == 2


def test_overlapping_runs_keep_latest_fetch_regardless_of_ingestion_order(queue, poll):
    poll(response(1, PARK_GROUPS), response(2, {"rides": [ride(1, 50)]}, 1, at(5.8)))
    poll(
        response(3, PARK_GROUPS, time=at(5), run_id=2),
        response(4, {"rides": [ride(1, 10)]}, 1, at(5.2), run_id=2),
    )
    assert values(queue.table.read(), "wait_time") == [(50,)]


def test_park_list_without_snapshots_is_published_on_next_run(spark, warehouse, poll):
    assert poll(response(1, PARK_GROUPS, time=at(days=-3))).steps == []
    poll(response(2, PARK_GROUPS, run_id=2), response(3, {}, 1, run_id=2))
    assert values(
        warehouse.parks_table(spark).read().select("loaded_at").distinct()
    ) == [(at(days=-3),), (at(),)]


def test_poll_cost_is_independent_of_history_size(
    spark, lake, warehouse, queue, arrive, poll
):
    discovered = (
        spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics.METRIC_FILES_DISCOVERED()
    )
    costs = []
    for days, now in ((2, at()), (60, at(days=100))):
        for day in range(1, days + 1):
            arrive(1, 5, time=now + (at(days=-day) - at()))
        rebuild(lake, warehouse)
        folders = set(queue.table.folders())
        baseline = discovered.getCount()
        requests = count_requests(lake)
        poll(
            response(days, PARK_GROUPS, time=now),
            response(days + 1, {"rides": [ride(1)]}, 1, now),
        )
        rewritten = folders - set(queue.table.folders())
        costs.append(
            {
                **requests(),
                "listed by Spark": discovered.getCount() - baseline,
                "rewritten": len(rewritten),
            }
        )
    assert costs[0] == costs[1]


def test_quarantine_replay_moves_only_correctable_rows(
    lake, lake_root, warehouse, queue
):
    rides = [
        ride(1),
        ride(2, "n/a"),
        ride(3, 50, is_open=1),
        ride(4, "N/A"),
        ride(5, "", is_open="maybe"),
    ]
    upload(lake_root, at(), "a.json", {"rides": rides})
    upload(lake_root, at(days=1), "a.json", {"rides": [ride(6, "soon")]})
    load_changed_files(lake, queue)
    unaffected_folders = set(
        queue.table.folders(part="rows") + queue.table.folders({at(days=1).date()})
    )

    assert replay_quarantined(queue.table, DEFAULT_CORRECTIONS)[1:] == (2, 3)
    actual = values(
        queue.table.read(), "ride_id", "is_open", "wait_time", "wait_time_category"
    )
    assert actual == [
        (1, True, 5, "Short"),
        (2, True, None, "Unknown"),
        (3, True, 50, "Long"),
    ]
    assert unaffected_folders < set(queue.table.folders())
    mtimes_before = get_file_mtimes(warehouse.folder)
    assert replay_quarantined(queue.table, DEFAULT_CORRECTIONS)[1:] == (0, 3)
    assert get_file_mtimes(warehouse.folder) == mtimes_before

    upload(lake_root, at(), "a.json", {"rides": [ride(7)]})
    load_changed_files(lake, queue)
    assert values(queue.table.read(), "ride_id") == [(7,)]


def test_interrupted_overwrite_is_atomic_per_file(spark, tmp_path):
    partition = (
        "layer=bronze/source=queue_times/year=2025/month=03/day=30/hour=12/minute=00"
    )
    uploads = [
        {
            "upload_id": i,
            "path": f"{partition}/{i % 9}.json",
            "content": f"text {i}",
            "uploaded_at": at(),
        }
        for i in range(18)
    ]
    report_df = lake_replace_and_reload(
        spark, write_datasets(tmp_path, lake_files=uploads)
    )
    upload_ids = [
        int(text.removeprefix("text "))
        for (text,) in values(report_df, "content_at_stop")
    ]
    assert sorted(upload_id % 9 for upload_id in upload_ids) == list(range(9))
    assert min(upload_ids) < 9 <= max(upload_ids)
