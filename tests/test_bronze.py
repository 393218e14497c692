"""Tests for bronze tables over individually uploaded files, and for compaction. The malformed lines are synthetic."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from ridelake.functions.clock import TimeRange
from ridelake.functions.records import BOOLEAN, INTEGER, TEXT
from ridelake.plans.bronze.compaction import (
    compact_lake,
    compact_into_pack,
    get_active_day,
)
from ridelake.plans.bronze.external import define_external_table
from ridelake.plans.bronze.snapshots import filter_partitions_after
from ridelake.plans.bronze.tables import BRONZE_QUEUE, set_up_bronze
from ridelake.sources.lake import Lake
from ridelake.sources.objects import ObjectStore
from ridelake.sources.workspace import generate_unique_name
from tests.support import at, count_requests, get_file_mtimes, upload, values

MALFORMED_LINES = ['{"park_id": 1, "rides": [', "[1]", '{"park_id": 1.5}']


def test_parses_valid_lines_and_flags_malformed_lines(lake, lake_root):
    upload(
        lake_root,
        at(5),
        "park_9.json",
        '{"park_id": "7", "rides": [1, 2], "lands": "[1]"}\r',
        " ",
        *MALFORMED_LINES,
        "{}",
    )
    upload(lake_root, at(5), "notes.txt", {"park_id": 8})
    df = BRONZE_QUEUE.read(lake)
    assert values(
        df,
        "park_id",
        "month",
        "minute",
        "lands",
        "land_count",
        "rides",
        "root_ride_count",
    ) == [
        (None, "03", "05", None, None, None, None),
        (7, "03", "05", '"[1]"', None, "[1,2]", 2),
    ]
    invalid_df = BRONZE_QUEUE.judged(lake.lines("queue_times")).filter(
        "problem IS NOT NULL"
    )
    assert dict(values(invalid_df, "line", "problem")) == dict(
        zip(MALFORMED_LINES, ["malformed_json", "not_object", "bad_id"], strict=True)
    )


@pytest.mark.parametrize("line", MALFORMED_LINES)
def test_strict_read_fails_on_malformed_line_even_for_count(lake, lake_root, line):
    upload(lake_root, at(), "park_1.json", {"park_id": 1}, line)
    with pytest.raises(
        PySparkException,
        match="line 2 of .*/day=30/hour=12/minute=00/park_1.json is bad",
    ):
        BRONZE_QUEUE.read(lake, strict=True).count()


def test_catalog_tables_discover_new_files_without_modifying_them(
    spark, lake, lake_root
):
    namespace = generate_unique_name("raw")
    set_up_bronze(lake, namespace)
    assert spark.table(f"{namespace}.queue_times").count() == 0

    upload(lake_root, at(), "park_1.json", {"park_id": 1})
    upload(
        lake_root,
        at(),
        "parks_list.json",
        {"id": 5, "name": "Solo"},
        source="parks_metadata",
    )
    assert values(spark.table(f"{namespace}.queue_times"), "park_id") == [(1,)]
    mtimes = get_file_mtimes(lake_root)
    set_up_bronze(lake, namespace)
    assert values(
        spark.table(f"{namespace}.parks_metadata"), "id", "name", "parks"
    ) == [(5, "Solo", None)]
    assert get_file_mtimes(lake_root) == mtimes


def test_partition_filter_prunes_earlier_days(spark, lake, lake_root):
    upload(lake_root, at(), "park_1.json", {"park_id": 1})
    compact_lake(lake, at(days=1).date())
    next(lake_root.rglob("*.json.gz")).write_text(
        "reading this would fail, as it is not compressed"
    )
    upload(lake_root, at(), "park_3.json", "a strict read of this would fail too")
    upload(lake_root, at(days=2), "park_2.json", {"park_id": 2})
    namespace = generate_unique_name("raw")
    set_up_bronze(lake, namespace, strict=True)
    assert values(
        filter_partitions_after(spark.table(f"{namespace}.queue_times"), at(days=1)),
        "park_id",
    ) == [(2,)]


def test_time_range_read_prunes_minute_partitions_and_matches_after_compaction(
    lake, lake_root
):
    times = [at(-1), at(), at(1), at(days=1), at(60, days=2), at(61, days=2)]
    for park_id, time in enumerate(times):
        upload(lake_root, time, "park.json", {"park_id": park_id})
    time_range = TimeRange(at(0.5), at(60.5, days=2))
    get_request_counts = count_requests(lake)
    assert values(BRONZE_QUEUE.read(lake, time_range), "park_id") == [(2,), (3,), (4,)]
    assert get_request_counts()["read"] == 3
    compact_lake(lake, at(days=3).date())
    assert values(BRONZE_QUEUE.read(lake, time_range), "park_id") == [(2,), (3,), (4,)]


def test_compaction_preserves_all_lines_and_skips_active_day(lake, lake_root):
    for minute in range(3):
        upload(
            lake_root,
            at(minute),
            "park_1.json",
            {"park_id": 1},
            {"park_id": 1},
            "a\tb",
            *MALFORMED_LINES,
        )
    active_day_file = upload(lake_root, at(days=1), "park_1.json", {"park_id": 1})
    lines = values(lake.lines("queue_times"))
    active_day_mtimes = get_file_mtimes(active_day_file.parent)

    (day_dir,) = compact_lake(lake, get_active_day(lake))
    assert values(lake.lines("queue_times")) == lines
    assert (
        len(get_file_mtimes(lake_root / day_dir)),
        len(get_file_mtimes(lake_root / "packed" / day_dir)),
    ) == (0, 1)
    assert get_file_mtimes(active_day_file.parent) == active_day_mtimes

    mtimes = get_file_mtimes(lake_root)
    assert compact_lake(lake, get_active_day(lake)) == []
    assert get_file_mtimes(lake_root) == mtimes


def test_next_compaction_merges_late_upload_into_compacted_day(lake, lake_root):
    for park_id in (1, 2):
        upload(lake_root, at(), f"park_{park_id}.json", {"park_id": park_id})
        (day_dir,) = compact_lake(lake, at(days=1).date())
    assert values(BRONZE_QUEUE.read(lake), "park_id") == [(1,), (2,)]
    assert (
        len(get_file_mtimes(lake_root / day_dir)),
        len(get_file_mtimes(lake_root / "packed" / day_dir)),
    ) == (0, 1)


def pack_in_this_process(lake, store):
    day_dir = next(iter(lake.day_folders("queue_times")))
    pack_path = lit(f"packed/{day_dir}/00000-of-00001.json.gz")
    compact_into_pack(
        store, lake.listing("queue_times").withColumn("pack", pack_path).toArrow()
    )


def read_and_cross_check_park_ids(spark, lake):
    """Return the park IDs from ``BRONZE_QUEUE.read`` after asserting that the catalog table has the same IDs."""
    namespace = generate_unique_name("raw")
    set_up_bronze(lake, namespace)
    rows = values(BRONZE_QUEUE.read(lake), "park_id")
    assert values(spark.table(f"{namespace}.queue_times"), "park_id") == rows
    return [park_id for (park_id,) in rows]


def test_compaction_preserves_uploads_between_pack_write_and_source_cleanup(
    spark, lake, lake_root
):
    class ConcurrentUploadStore(ObjectStore):
        def replace(self, path, content):
            super().replace(path, content)
            upload(lake_root, at(), "a.json", {"park_id": 3})
            upload(lake_root, at(), "c.json", {"park_id": 4})

    upload(lake_root, at(), "a.json", {"park_id": 1})
    upload(lake_root, at(), "b.json", {"park_id": 2})
    pack_in_this_process(lake, ConcurrentUploadStore(lake.objects.root))
    assert read_and_cross_check_park_ids(spark, lake) == [2, 3, 4]
    compact_lake(lake, at(days=1).date())
    assert read_and_cross_check_park_ids(spark, lake) == [2, 3, 4]


@pytest.mark.parametrize("requests_before_the_stop", range(3))
def test_interrupted_compaction_does_not_drop_or_duplicate_lines(
    spark, lake, lake_root, requests_before_the_stop
):
    request_budget = iter(range(requests_before_the_stop))

    class FailingStore(ObjectStore):
        def draft(self, path, content):
            return (super().draft(path, content), next(request_budget))[0]

        def each(self, request, items):
            return [request(item) for item in items]

        def retire(self, path, content):
            next(request_budget)
            super().retire(path, content)

    for park_id in (1, 2):
        upload(lake_root, at(), f"park_{park_id}.json", {"park_id": park_id})
    with pytest.raises(StopIteration):
        pack_in_this_process(lake, FailingStore(lake.objects.root))
    assert read_and_cross_check_park_ids(spark, lake) == [1, 2]
    (day_dir,) = compact_lake(lake, at(days=1).date())
    assert (
        values(BRONZE_QUEUE.read(lake), "park_id"),
        get_file_mtimes(lake_root / day_dir),
    ) == ([(1,), (2,)], {})


def test_compaction_splits_large_day_and_keeps_pack_count_stable(lake, lake_root):
    for park_id in range(40):
        upload(lake_root, at(), f"park_{park_id}.json", {"park_id": park_id})
    compact_lake(lake, at(days=1).date(), pack_bytes=200)
    upload(lake_root, at(), "park_0.json")
    compact_lake(lake, at(days=1).date())
    assert len(get_file_mtimes(lake_root / "packed")) == 3
    assert values(BRONZE_QUEUE.read(lake), "park_id") == [
        (park_id,) for park_id in range(1, 40)
    ]


def test_paths_with_special_characters_round_trip_and_stay_under_lake_root(
    spark, tmp_path
):
    lake = Lake(spark, str(tmp_path / "a lake%20"))
    partition_dir = "layer=bronze/source=queue_times/year=20%41/month=a b+c/day=é/hour=1:2/minute=..\\"
    paths = [
        f"{partition_dir}/{name}"
        for name in ("_hidden.json", ".dot.json", "a:b%3A.json")
    ]
    files = [
        (path, f'{{"park_id": {park_id}}}')
        for park_id, path in enumerate([*paths, "../out.json"])
    ]
    lake.store(spark.createDataFrame(files, "path STRING, content STRING"))
    assert values(lake.files("queue_times"), "path", "content") == sorted(files[:3])
    assert values(spark.sql(lake.lines_query("queue_times")), "path", "line") == sorted(
        files[:3]
    )
    assert list(tmp_path.iterdir()) == [tmp_path / "a lake%20"]


def test_external_table_applies_schema_discovers_new_files_and_reports_bad_lines(
    spark, lake, lake_root
):
    namespace = generate_unique_name("own")
    columns = ({"is dry": BOOLEAN, "note": TEXT}, {"site": TEXT, "week": INTEGER})
    define_external_table(lake, namespace, "weather", "other/v1.0/", *columns)
    define_external_table(
        lake, namespace, "strict", "other/v1.0/", *columns, strict=True
    )
    lines = '{"is dry": "TRUE", "note": 12.50, "more": 1}\n\n{"is dry": "yes"}\n{}'
    folders = [
        "site=a/week=04",
        "site=a/week=x",
        "week=1/site=a",
        "site=a",
        "site=a/week=1/more=1",
    ]
    lake.store(
        spark.createDataFrame(
            [(f"other/v1.0/{folder}/f.json", lines) for folder in folders],
            ["path", "content"],
        )
    )
    assert values(spark.table(f"{namespace}.weather")) == [
        ("a", 4, None, None),
        ("a", 4, True, "12.50"),
    ]
    assert values(
        spark.table(f"{namespace}.weather_bad_lines"), "line_no", "problem"
    ) == [(3, "bad_value")]
    with pytest.raises(
        PySparkException, match="line 3 of other/v1.0/site=a/week=04/f.json"
    ):
        spark.table(f"{namespace}.strict").count()
