"""Tests for the CLI, using a directory of synthetic files as the feed."""

import json

import pytest

from ridelake.cli import main
from ridelake.registry import get_all_jobs
from tests.support import at, ride, upload, values, write_feed


@pytest.fixture
def command(lake_root, warehouse):
    path_args = ["--lake", str(lake_root), "--warehouse", warehouse.folder]
    namespace_args = [
        "--raw-namespace",
        warehouse.raw_namespace,
        "--silver-namespace",
        warehouse.silver_namespace,
    ]
    return lambda *args: main([*map(str, args), *path_args, *namespace_args])


@pytest.fixture
def waits(spark, warehouse):
    table_name = f"{warehouse.silver_namespace}.{warehouse.silver_queue}"
    return lambda: [wait for (wait,) in values(spark.table(table_name), "wait_time")]


@pytest.fixture
def arrive(lake_root):
    return lambda time, wait: upload(
        lake_root, time, "park_1.json", {"park_id": 1, "rides": [ride(1, wait)]}
    )


def test_poll_publishes_data_and_its_log_can_be_reingested(command, waits, tmp_path):
    feed_url = write_feed(tmp_path / "feed", [{"id": 1}], {1: {"rides": [ride(1, 20)]}})
    command("poll", feed_url, tmp_path / "log", "--connections", 1, "--incremental")
    assert waits() == [20]
    command("ingest", tmp_path / "log")
    assert waits() == [20]


def test_update_loads_new_files_and_backfill_loads_late_files(command, waits, arrive):
    arrive(at(days=1), 1)
    command("refresh", "--strict")
    arrive(at(days=2), 2)
    arrive(at(), 3)
    command("update", "--lookback", 30)
    assert waits() == [1, 2]
    command("compact")
    command("backfill", at().date(), at().date())
    assert waits() == [1, 2, 3]


def test_follow_loads_each_file_once(command, waits, arrive):
    for wait in (1, 2):
        arrive(at(-wait), wait)
        command("follow")
    assert waits() == [1, 2]


def test_status_reports_rejected_record_counts(command, lake_root, capsys):
    upload(
        lake_root,
        at(),
        "park_1.json",
        {"park_id": 1, "rides": [ride(1), ride(2), ride(3, "n/a")]},
        "<html>",
    )
    command("refresh")
    command("status")
    queue_status, parks_status = map(json.loads, capsys.readouterr().out.splitlines())
    assert list(queue_status.values()) == ["queue_times_cleaned", str(at()), 2, 1, 1, 0]
    assert (parks_status["watermark"], parks_status["rows"]) == (None, 0)


def test_jobs_lists_every_job_with_description(capsys):
    main(["jobs"])
    listed_jobs = [
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    ]
    assert [name for name, _ in listed_jobs] == list(get_all_jobs())


def test_run_writes_complete_job_output(spark, sample_dir, tmp_path):
    main(["run", "snapshot_gaps", sample_dir, "--output", str(tmp_path / "gaps")])
    assert values(spark.read.parquet(str(tmp_path / "gaps"))) == values(
        get_all_jobs()["snapshot_gaps"](spark, sample_dir)
    )
