"""Test landing responses in the lake, where the latest fetch overwrites each file. All responses are synthetic."""

import json

import pytest

from ridelake.plans.bronze.compaction import compact_lake
from ridelake.plans.ingest.landing import get_landing_log, land, land_candidates
from ridelake.plans.silver.recovery import stopping_before_commit
from tests.support import at, get_file_mtimes, make_dataframe, response, upload, values


@pytest.fixture
def landing(spark, lake):
    return lambda *responses: land(
        make_dataframe(spark, "api_responses", responses), lake
    )


def stored(lake, source="queue_times"):
    rows = values(lake.lines(source), "minute", "file_name", "line")
    return [(minute, file_name, json.loads(line)) for minute, file_name, line in rows]


def test_writes_snapshot_to_minute_partition_as_single_line_with_park_id(
    landing, lake_root
):
    landing(
        response(
            1,
            '{\n "park_id": 99,\r\n "rides": [{"name": "a\\nb"}], "note": null}',
            7,
            at(5.5),
        )
    )
    (file,) = lake_root.glob(
        "layer=bronze/source=queue_times/year=2025/month=03/day=30/hour=12/minute=05/*"
    )
    assert file.name == "park_7.json"
    (line,) = file.read_text().splitlines()
    assert json.loads(line) == {"park_id": 7, "rides": [{"name": "a\nb"}], "note": None}


def test_skips_failed_responses_and_empty_or_invalid_bodies(landing, lake):
    landing(
        response(1, {}, 1),
        response(2, {"v": 1}, 1, at(0.5), status=500),
        response(3, {"v": 1}, 2, status=404),
        response(4, {"v": 1}, 3, error="timed out"),
        *(
            response(5 + index, body, 4)
            for index, body in enumerate(["[]", "7", "<html>", '{"v": 1} x'])
        ),
    )
    assert stored(lake) == [("00", "park_1.json", {"park_id": 1})]


def test_later_landing_overwrites_only_matching_files(landing, lake):
    landing(
        response(1, [{"v": 1}, 3], 1),
        response(2, [{"park_id": 1}], 2),
        response(3, {"v": 1}, 1, at(5)),
    )
    for _ in range(2):
        landing(response(4, {"v": 2}, 1, at(0.5)))
        assert stored(lake) == [
            ("00", "park_1.json", {"park_id": 1, "v": 2}),
            ("00", "park_2.json", {"park_id": 1}),
            ("05", "park_1.json", {"park_id": 1, "v": 1}),
        ]


def test_empty_park_list_clears_minute_partition(landing, lake):
    landing(response(1, [{"id": 1}, {"id": 1}]), response(2, {"id": 2}, time=at(5)))
    assert [record["id"] for *_, record in stored(lake, "parks_metadata")] == [1, 1, 2]
    landing(response(3, [], time=at(0.5)))
    assert stored(lake, "parks_metadata") == [("05", "parks_list.json", {"id": 2})]


@pytest.mark.parametrize("compacted", [False, True])
def test_overwrites_files_from_another_collector(landing, lake, lake_root, compacted):
    for park_id in (1, 2):
        upload(lake_root, at(), f"park_{park_id}.json", {"v": 1, "park_id": park_id})
    if compacted:
        assert compact_lake(lake, before=at(days=1).date())
    landing(response(1, {"v": 2}, 1))
    assert [(name, record["v"]) for _, name, record in stored(lake)] == [
        ("park_1.json", 2),
        ("park_2.json", 1),
    ]


def test_writes_array_elements_verbatim(landing, lake_root):
    elements = ['{"v":1.50,"park_id":"n/a"}', "3", '"[a]"', "null", "[{}]"]
    landing(response(1, f"[{', '.join(elements)}]", 7))
    (file,) = lake_root.rglob("park_7.json")
    assert file.read_text().splitlines() == elements


def test_stale_response_does_not_overwrite_newer_file(landing, lake, lake_root):
    landing(response(1, {"v": 50}, 1, at(5.8)))
    mtimes_before = get_file_mtimes(lake_root / "layer=bronze")
    landing(response(2, {"v": 10}, 1, at(5.2)), response(1, {"v": 50}, 1, at(5.8)))
    assert get_file_mtimes(lake_root / "layer=bronze") == mtimes_before


def test_interrupted_landing_can_be_retried_without_data_loss(spark, landing, lake):
    landing(response(1, {"v": 1}, 1), response(2, {"v": 1}, 2))
    with stopping_before_commit(get_landing_log(lake)) as failing_log:
        land_candidates(
            make_dataframe(spark, "api_responses", [response(3, {"v": 2}, 1)]),
            lake,
            failing_log,
        )
    assert len(stored(lake)) == 2
    landing(response(3, {"v": 2}, 1), response(4, {"v": 3}, 3))
    assert [(record["park_id"], record["v"]) for *_, record in stored(lake)] == [
        (1, 2),
        (2, 1),
        (3, 3),
    ]
