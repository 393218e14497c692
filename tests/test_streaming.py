"""Test that streaming jobs produce the same tables regardless of arrival order or point of failure."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import floor, rand

from ridelake.plans.silver.lake_loads import bad_lines
from ridelake.registry import get_all_jobs
from ridelake.sources import replay
from ridelake.sources.day_table import DayTable
from ridelake.streaming import alerts, landing, live_views, runner, silver
from tests import awkward_data
from tests.statements import STATEMENTS
from tests.support import (
    assert_same_rows,
    at,
    get_file_mtimes,
    make_dataframe,
    reading,
    response,
    ride,
    run_sql,
    snapshot,
    store,
    values,
    write_datasets,
)

STREAMS = {
    name: job for name, job in get_all_jobs().items() if name.startswith("stream_")
}


class Stop(Exception):
    pass


def run_with_stops(stream, checkpoint, *steps):
    """Run the second micro-batch three times: fail just before its last table commits, just after, then succeed."""
    *prior_steps, (table, step) = steps

    for fail_after_commit in (False, True):

        class FailingTable(DayTable):
            def commit(
                self,
                added,
                replaced=(),
                progress=None,
                fail_after_commit=fail_after_commit,
            ):
                if fail_after_commit or progress.position != 1:
                    super().commit(added, replaced, progress)
                if progress.position == 1:
                    raise Stop

        try:
            runner.run_available(
                stream,
                checkpoint,
                *prior_steps,
                (FailingTable(table.spark, table.path, table.layout), step)
            )
            return
        except StreamingQueryException as exc:
            assert Stop.__name__ in str(exc)
    runner.run_available(stream, checkpoint, *steps)


@pytest.fixture(scope="module")
def scattered_dir(tmp_path_factory):
    """Write datasets whose rows, including duplicates, are randomly distributed across files."""
    return write_datasets(
        tmp_path_factory.mktemp("scattered"),
        files=3,
        **awkward_data.generate_datasets(seed=2)
    )


@pytest.fixture(scope="module")
def disturbed(request, spark, scattered_dir):
    """Run the selected streams with random batching and injected failures. They are small, so they run concurrently."""
    selected = [
        item.callspec.params["name"]
        for item in request.session.items
        if "disturbed" in item.fixturenames
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        max_workers=4
    ) as pool:
        patch.setattr(replay, "wave_number", lambda *_: floor(rand(1) * 3))
        for module in (alerts, landing, live_views, silver):
            patch.setattr(module, "run_available", run_with_stops)
        return {
            name: pool.submit(
                lambda job: job(spark, scattered_dir).toArrow(), STREAMS[name]
            )
            for name in selected
        }


@pytest.mark.parametrize("name", STREAMS)
def test_result_is_independent_of_arrival_order_and_restarts(
    disturbed, scattered_dir, name
):
    assert_same_rows(disturbed[name].result(), run_sql(STATEMENTS[name], scattered_dir))


@pytest.mark.parametrize("files", [1, 10])
def test_replay_yields_same_batch_count_for_any_file_count_and_cleans_up(
    spark, tmp_path, files
):
    data_dir = write_datasets(
        tmp_path, files, ride_history=[reading(at(minutes)) for minutes in range(30)]
    )
    staging_dir = Path(spark.conf.get("spark.checkpoint.dir"), "replays")
    mtimes_before = get_file_mtimes(staging_dir)
    batch_count = 0
    for _ in replay.replay(spark, data_dir, "ride_history"):
        batch_count += 1
        assert get_file_mtimes(staging_dir) != mtimes_before
    assert (batch_count, get_file_mtimes(staging_dir)) == (3, mtimes_before)


def test_late_files_are_loaded_once_and_malformed_lines_are_quarantined(
    spark, lake, warehouse, tmp_path
):
    queue_step, _ = warehouse.steps(spark)
    for day in (1, 0):
        # The second line is deliberately truncated, and the second ride has a synthetic wait time that fails to cast.
        store(
            lake,
            at(days=day),
            "park_1.json",
            {"park_id": 1, "rides": [ride(1), ride(2, "n/a")]},
            '{"park_',
        )
        silver.load_lake_incrementally(lake, queue_step, str(tmp_path / "checkpoint"))
    assert values(queue_step.table.read(), "timestamp") == [(at(),), (at(days=1),)]
    assert (
        queue_step.table.quarantine().count(),
        bad_lines(queue_step.ledger).count(),
    ) == (2, 2)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that runs a streaming job on a new batch and returns the dates of the replaced folders."""

    def process_batch(streaming_job, dataset, rows, table, *extra_tables):
        batch_df = make_dataframe(spark, dataset, rows)
        folders_before = table.folders()
        batch_df.write.mode("append").parquet(str(tmp_path / "inbox"))
        stream = spark.readStream.schema(batch_df.schema).parquet(
            str(tmp_path / "inbox")
        )
        streaming_job(stream, table, *extra_tables, str(tmp_path / "checkpoint"))
        return sorted(
            folder.day for folder in set(folders_before) - set(table.folders())
        )

    return process_batch


@pytest.mark.parametrize(
    ("keep", "layout"),
    [
        (alerts.keep_long_wait_spells, alerts.SPELLS_LAYOUT),
        (live_views.keep_wait_windows, live_views.WINDOWS_LAYOUT),
    ],
)
def test_late_reading_rewrites_only_affected_partitions(
    spark, deliver, tmp_path, keep, layout
):
    table = DayTable(spark, str(tmp_path / "table"), layout)
    deliver(
        keep,
        "ride_history",
        [reading(at(days=day), wait=60) for day in range(20)],
        table,
    )
    late_and_new_readings = [
        reading(at(5, days=1), wait=60),
        reading(at(days=20), wait=60),
    ]
    assert deliver(keep, "ride_history", late_and_new_readings, table) == [
        at(days=1).date()
    ]
    assert (
        deliver(keep, "ride_history", [reading(at(300, days=2), wait=60)], table) == []
    )


def test_delivery_rewrites_missing_snapshots_only_for_its_run(spark, deliver, tmp_path):
    missing = DayTable(
        spark, str(tmp_path / "missing"), alerts.MISSING_SNAPSHOTS_LAYOUT
    )
    deliveries = DayTable(spark, str(tmp_path / "deliveries"), alerts.DELIVERIES_LAYOUT)
    responses = [
        response(run_id, [{"id": 1}], time=at(5 * run_id), run_id=run_id)
        for run_id in (1, 2)
    ]
    responses.append(response(3, {}, 1, at(6), run_id=1))
    replaced_days = [
        deliver(
            alerts.keep_missing_snapshots, "api_responses", [row], missing, deliveries
        )
        for row in responses
    ]
    assert (replaced_days, values(missing.read(), "run_id")) == (
        [[], [], [at().date()]],
        [(2,)],
    )


def test_newer_upload_rewrites_only_its_partition_and_stale_upload_is_ignored(
    spark, queue_table, tmp_path
):
    uploads = DayTable(spark, str(tmp_path / "uploads"), silver.UPLOADS_LAYOUT)
    input_dir = str(tmp_path / "inbox")

    def merge_batch(*snapshots):
        batch_df = make_dataframe(spark, "bronze_queue", snapshots)
        batch_df.write.mode("append").parquet(input_dir)
        stream = spark.readStream.schema(batch_df.schema).parquet(input_dir)
        silver.merge_snapshots(
            stream, queue_table, uploads, str(tmp_path / "checkpoint")
        )
        return sorted(
            queue_table.read().inputFiles(), key=lambda file: Path(file).parents[1].name
        )

    first_day_file, _ = merge_batch(
        snapshot(1, at(), [ride(1)]), snapshot(1, at(days=1), [ride(1)])
    )
    assert merge_batch(snapshot(1, at(days=1), [], uploaded_at=at(days=3))) == [
        first_day_file
    ]
    assert merge_batch(snapshot(1, at(days=1), [ride(2)], uploaded_at=at(days=2))) == [
        first_day_file
    ]
