"""Scalability tests: driver-side work and per-task memory must stay bounded as the data grows."""

from contextlib import contextmanager
from posixpath import dirname
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, spark_partition_id

from ridelake.functions.records import INTEGER, TEXT
from ridelake.operators import keyed
from ridelake.plans.bronze.compaction import compact_lake
from ridelake.plans.bronze.external import define_external_table
from ridelake.plans.bronze.tables import set_up_bronze
from ridelake.plans.ingest.run import ingest, land_runs
from ridelake.plans.quality.silver_audit import find_duplicate_keys
from ridelake.plans.silver.lake_loads import load_changed_files
from ridelake.plans.silver.recovery import lake_replace_and_reload
from ridelake.plans.silver.tables import create_queue_table_from_history
from ridelake.sources.objects import ObjectStore, list_files, read_content_batches
from ridelake.sources.replay import replay
from ridelake.sources.workspace import generate_unique_name
from ridelake.streaming import live_views
from tests.support import (
    at,
    make_dataframe,
    get_physical_plan,
    reading,
    response,
    ride,
    settings,
    upload,
    values,
    write_datasets,
)


def count_driver_listed_files(spark):
    return (
        spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics.METRIC_FILES_DISCOVERED().getCount()
    )


@contextmanager
def executed_plans(spark):
    """Yield a list that is populated on exit with the physical plans of the queries run inside the block."""

    def get_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        recent = (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .takeRight(200)
        )
        return {
            execution.executionId(): execution
            for execution in map(recent.apply, range(recent.size()))
        }

    plans = []
    last_id = max(get_executions(), default=-1)
    yield plans
    plans.extend(
        execution.physicalPlanDescription()
        for exec_id, execution in get_executions().items()
        if exec_id > last_id
    )


def test_external_table_distributes_file_listing_and_reads_across_tasks(
    spark, lake, lake_root
):
    folder = lake_root / "other" / "site=New%20York"
    folder.mkdir(parents=True)
    for i in range(40):
        (folder / f"{i}.json").write_text(f'{{"id": {i}}}')
    namespace = generate_unique_name("own")
    listed_before = count_driver_listed_files(spark)
    define_external_table(
        lake, namespace, "sites", "other", {"id": INTEGER}, {"site": TEXT}
    )
    df = spark.table(f"{namespace}.sites")
    assert values(df) == [("New York", i) for i in range(40)]
    assert count_driver_listed_files(spark) == listed_before
    assert len(set(values(df, spark_partition_id()))) >= min(
        2, spark.sparkContext.defaultParallelism
    )


def test_query_fails_on_concurrent_compaction_instead_of_skipping_files(
    spark, lake, lake_root
):
    upload(lake_root, at(), "park_1.json", {"park_id": 1})
    lines_df = spark.sql(lake.lines_query("queue_times"))
    get_physical_plan(lines_df)
    compact_lake(lake, at(days=1).date())
    with pytest.raises(PySparkException, match="compacted during the query"):
        lines_df.collect()


def test_replaced_file_contents_are_not_broadcast(spark, tmp_path):
    path = "layer=bronze/source=queue_times/year=2025/month=03/day=30/hour=12/minute=00/a.json"
    uploads = [
        {
            "upload_id": i,
            "path": path,
            "content": f'{{"park_id": {i}}}',
            "uploaded_at": at(),
        }
        for i in (1, 2)
    ]
    report_df = lake_replace_and_reload(
        spark, write_datasets(tmp_path, lake_files=uploads)
    )
    assert "Broadcast" not in get_physical_plan(report_df)
    assert values(report_df, "uploads", "content") == [(2, '{"park_id": 2}')]


def test_delete_keys_above_row_threshold_are_not_broadcast_despite_small_files(
    spark, queue_table, monkeypatch
):
    readings_df = make_dataframe(
        spark, "ride_history", [reading(at(), ride_id) for ride_id in range(5)]
    )
    queue_table.append(readings_df.withColumn("wait_time_category", lit("Short")))
    monkeypatch.setattr(keyed, "_BROADCAST_ROWS", 2, raising=False)
    for num_keys in (2, 3):
        keys_df = (
            queue_table.read()
            .filter(f"ride_id < {num_keys}")
            .select("timestamp", "ride_id")
        )
        pending_delete = queue_table.without_keys(keys_df)
        assert (
            pending_delete.rows().count(),
            "Broadcast" in get_physical_plan(pending_delete.rows()),
        ) == (num_keys, num_keys == 2)


def test_bronze_tables_list_files_on_executors_and_stay_in_their_namespace(
    spark, lake, lake_root
):
    for minute in range(3):
        upload(lake_root, at(minute), "park.json", {"park_id": minute})
    namespace = generate_unique_name("raw")
    listed_before = count_driver_listed_files(spark)
    tables_before = values(spark.sql("SHOW TABLES"))
    set_up_bronze(lake, namespace)
    assert values(spark.table(f"{namespace}.queue_times"), "park_id") == [
        (0,),
        (1,),
        (2,),
    ]
    assert (count_driver_listed_files(spark), values(spark.sql("SHOW TABLES"))) == (
        listed_before,
        tables_before,
    )


@pytest.fixture
def frugal_lake(lake):
    """Return a lake that raises ``MemoryError`` when a task writes more than 4 MB in a single batch."""

    class MemoryLimitedStore(ObjectStore):
        def replace_all(self, files):
            if sum(len(content) for _, content in files) > 4_000_000:
                raise MemoryError
            super().replace_all(files)

    lake.objects = MemoryLimitedStore(lake.objects.root)
    return lake


def test_task_writes_large_files_in_bounded_batches(spark, frugal_lake):
    files_df = spark.range(40, numPartitions=1).selectExpr(
        "concat('a/', id) AS path", "repeat('x', 500000) AS content"
    )
    assert frugal_lake.store(files_df).count() == 40


def test_task_reads_large_files_in_bounded_batches(tmp_path):
    # The invalid UTF-8 byte in the last file is synthetic.
    contents = ["é".encode() * 250_000] * 19 + [b"a\xffb"]
    for i, content in enumerate(contents):
        (tmp_path / str(i)).write_bytes(content)
    listing = pa.record_batch(
        {"path": list(map(str, range(20))), "size": list(map(len, contents))}
    )
    batches = list(read_content_batches([listing], ObjectStore(str(tmp_path))))
    assert max(batch.nbytes for batch in batches) < 4_000_000
    assert pa.Table.from_batches(batches)["content"].to_pylist() == [
        "é" * 250_000
    ] * 19 + ["a\ufffdb"]


def test_land_runs_writes_large_park_lists_in_bounded_batches(spark, frugal_lake):
    responses = [
        response(
            run_id, [{"id": 1, "name": "x" * 500_000}], time=at(run_id), run_id=run_id
        )
        for run_id in range(12)
    ]
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert (
            land_runs(
                make_dataframe(spark, "api_responses", responses), frugal_lake
            ).parks_found
            == 12
        )
    assert frugal_lake.lines("parks_metadata").count() == 12


def test_ingest_lists_and_reads_folder_in_same_python_worker(
    spark, lake, lake_root, warehouse
):
    class ListBeforeReadStore(ObjectStore):
        listed = ()

        def children(self, folder):
            self.listed += (folder,)
            return super().children(folder)

        def read(self, path):
            if dirname(path) not in self.listed or not path.endswith(".json"):
                raise PermissionError(path)
            return super().read(path)

    upload(lake_root, at(), "park_1.json.bak", {"park_id": 1, "rides": [ride(9)]})
    lake.objects = ListBeforeReadStore(lake.objects.root)
    responses = [response(1, [{"id": 1}]), response(2, {"rides": [ride(5)]}, park_id=1)]
    ingest(make_dataframe(spark, "api_responses", responses), lake, warehouse)
    assert values(warehouse.queue_table(spark).read(), "park_id", "ride_id") == [(1, 5)]


def test_find_duplicate_keys_uses_single_shuffle(spark):
    rows = [
        reading(at(), 1),
        reading(at(), None),
        reading(at(), None),
        reading(at(), None, 9),
    ]
    duplicates_df = find_duplicate_keys(make_dataframe(spark, "ride_history", rows))
    assert get_physical_plan(duplicates_df).count(") Exchange") == 1
    assert values(duplicates_df) == [(at(), 1, None, None, 3, 2, True, 5, 9)]


def test_replace_all_creates_folder_once_and_does_not_read_new_files(tmp_path):
    store = ObjectStore(str(tmp_path))
    mock_fs = Mock(wraps=store._files, type_name="local")
    store._connection = mock_fs, str(tmp_path)
    store.replace_all([(f"a/{i}", b"{}") for i in range(5)])
    assert (mock_fs.create_dir.call_count, mock_fs.open_input_file.call_count) == (1, 0)
    assert [file.read_text() for file in (tmp_path / "a").iterdir()] == ["{}"] * 5


def test_load_reads_each_changed_file_once(spark, lake, lake_root, warehouse, tmp_path):
    read_log_path = tmp_path / "opened"

    class ReadLoggingStore(ObjectStore):
        def read(self, path):
            with read_log_path.open("a") as log:
                print(path, file=log)
            return super().read(path)

    upload(lake_root, at(), "park_1.json", {"park_id": 1, "rides": [ride(1)]})
    lake.objects = ReadLoggingStore(lake.objects.root)
    assert load_changed_files(lake, warehouse.steps(spark)[0]).rows_loaded == 1
    assert len(read_log_path.read_text().splitlines()) == 1


def test_unsorted_history_is_partitioned_by_day_without_shuffle(spark, tmp_path):
    rows = [reading(at(days=i * 7 % 20), i) for i in range(60)]
    with executed_plans(spark) as plans:
        table = create_queue_table_from_history(
            spark, write_datasets(tmp_path, ride_history=rows)
        )
    assert plans and not any("Exchange" in plan for plan in plans)
    assert (len(table.folders()), table.read().count()) == (20, 60)
    assert values(table.read({at().date()}), "ride_id") == [(0,), (20,), (40,)]


def test_list_files_yields_batches_lazily(tmp_path):
    for folder in "abc":
        (tmp_path / folder).mkdir()
        for i in range(1500):
            (tmp_path / folder / str(i)).touch()
    store = ObjectStore(str(tmp_path))
    folders_df = Mock()
    store.children = Mock(wraps=store.children)
    list_files(folders_df, store)
    map_func, _ = folders_df.select().mapInArrow.call_args.args
    batches = map_func([pa.record_batch({"path": list("abc")})])
    first_batch = next(batches)
    assert store.children.call_count == 2
    assert len(first_batch) + sum(map(len, batches)) == 4500


def test_replay_avoids_sort_even_in_externally_created_session(spark, tmp_path):
    session = spark.newSession()
    session.conf.unset("spark.sql.maxConcurrentOutputFileWriters")
    data_dir = write_datasets(
        tmp_path, ride_history=[reading(at(minute)) for minute in range(9)]
    )
    with executed_plans(session) as plans:
        assert len(list(replay(session, data_dir, "ride_history"))) == 3
    assert plans and not any("Sort " in plan for plan in plans)


def test_current_ride_status_compares_only_latest_readings_per_ride(
    spark, tmp_path, monkeypatch
):
    input_row_counts = []

    def spy_greatest_per_key(df, *args):
        input_row_counts.append(df.count())
        return keyed.greatest_per_key(df, *args)

    monkeypatch.setattr(live_views, "greatest_per_key", spy_greatest_per_key)
    rows = [
        reading(at(minute), wait=wait)
        for minute in range(30)
        for wait in (minute, None)
    ]
    status_df = live_views.stream_current_ride_status(
        spark, write_datasets(tmp_path, ride_history=rows)
    )
    assert values(status_df, "timestamp", "wait_time") == [(at(29), 29)]
    assert input_row_counts == [2, 3, 3]
