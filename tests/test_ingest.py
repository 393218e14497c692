"""End-to-end ingestion tests, from fetch to publish, using a directory of synthetic files as the feed."""

import json
from urllib.error import HTTPError, URLError

import pytest

from ridelake.errors import DataQualityError
from ridelake.plans.ingest.collector import poll
from ridelake.plans.ingest.park_lists import resolve_names
from ridelake.plans.ingest.run import ingest
from ridelake.sources import client
from tests.support import at, make_dataframe, response, ride, values, write_feed

PARK_GROUPS = [
    {
        "id": 50,
        "name": "Fun Ltd",
        "parks": [{"id": 1, "name": "Docks"}, {"id": 2}, {"id": 1}],
    },
    {"id": 3},
]


@pytest.fixture
def run(spark, lake, warehouse):
    return lambda *responses, **options: ingest(
        make_dataframe(spark, "api_responses", responses), lake, warehouse, **options
    )


def test_poll_fetches_each_listed_park_once(spark, tmp_path):
    feed_url = write_feed(
        tmp_path / "feed", PARK_GROUPS, {1: {"rides": [ride(1)]}, 3: {}, 4: {}}
    )
    responses_df = poll(
        spark,
        client.FeedClient(feed_url, connections=2, pause_seconds=0),
        str(tmp_path / "log"),
        run_id=8,
    )
    assert values(
        responses_df.withColumn("error", responses_df.error.isNotNull()).drop(
            "body", "fetched_at"
        )
    ) == [
        (8_000_000_000, 8, "parks_metadata", None, 200, False, 1),
        (8_000_000_001, 8, "queue_times", 1, 200, False, 1),
        (8_000_000_002, 8, "queue_times", 2, None, True, 3),
        (8_000_000_004, 8, "queue_times", 3, 200, False, 1),
    ]
    assert json.loads(responses_df.filter("park_id = 1").first().body) == {
        "rides": [ride(1)]
    }


def test_poll_fetches_no_parks_when_park_list_is_missing(spark, tmp_path):
    feed_client = client.FeedClient(tmp_path.as_uri(), connections=1, pause_seconds=0)
    assert values(poll(spark, feed_client, str(tmp_path / "log")), "source") == [
        ("parks_metadata",)
    ]


def test_client_retries_connection_errors_but_not_http_errors(monkeypatch):
    errors = [URLError("no route"), HTTPError("", 503, "busy", {}, None)]

    def failing_urlopen(url, timeout):
        raise errors.pop(0)

    monkeypatch.setattr(client, "urlopen", failing_urlopen)
    outcome = client.FeedClient("https://feed.example", pause_seconds=0).outcome(1)
    assert (outcome["status"], outcome["attempts"], outcome.get("error")) == (
        503,
        2,
        None,
    )


def test_ingest_is_idempotent_and_publishes_only_listed_parks(spark, run, warehouse):
    snapshots = [
        response(park_id, {"rides": [ride(1)]}, park_id) for park_id in (1, 3, 4)
    ]
    snapshot_without_park_list = response(9, {"rides": [ride(1)]}, 2, run_id=2)
    for _ in range(2):
        report = run(response(0, PARK_GROUPS), *snapshots, snapshot_without_park_list)
        assert (report.parks_found, report.valid_snapshots) == (4, 3)
        assert [step.rows_loaded for step in report.steps] == [2, 3]
    assert values(
        spark.table(f"{warehouse.silver_namespace}.{warehouse.silver_queue}"), "park_id"
    ) == [(1,), (3,)]


def test_ingest_without_valid_snapshots_lands_park_list_but_publishes_nothing(
    spark, run, lake, warehouse
):
    assert run(
        response(0, PARK_GROUPS), response(1, [], 1), response(2, {}, 2, status=404)
    ) == (4, 0, [])
    assert lake.lines("parks_metadata").count() == len(PARK_GROUPS)
    assert warehouse.parks_table(spark).folders() == []


def test_strict_ingest_propagates_transform_errors(run):
    with pytest.raises(DataQualityError):
        run(
            response(0, PARK_GROUPS),
            response(1, {"rides": [ride(1, "soon")]}, 1),
            strict=True,
        )


def test_incremental_ingest_rewrites_only_affected_minutes(spark, run, warehouse):
    def ingest_at(minutes, wait):
        time = at(minutes)
        run(
            response(0, PARK_GROUPS, time=time),
            response(1, {"rides": [ride(1, wait)]}, 1, time),
            incremental=True,
        )

    table = warehouse.queue_table(spark)
    ingest_at(0, wait=1)
    initial_folders = table.folders()
    ingest_at(5, wait=2)
    ingest_at(5.5, wait=3)
    assert values(table.read(), "timestamp", "wait_time") == [(at(), 1), (at(5), 3)]
    assert set(initial_folders) < set(table.folders())
    assert warehouse.parks_table(spark).read().count() == 6


def test_strict_lookup_rejects_unknown_park_name(spark):
    responses_df = make_dataframe(spark, "api_responses", [response(0, PARK_GROUPS)])
    known_df, unknown_df = (
        make_dataframe(spark, "park_requests", [{"park_name": name}])
        for name in ("Docks", "docks")
    )
    assert values(resolve_names(known_df, responses_df, strict=True), "park_id") == [
        (1,)
    ]
    with pytest.raises(DataQualityError, match="docks"):
        resolve_names(unknown_df, responses_df, strict=True)
