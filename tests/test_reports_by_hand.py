"""Check each report against hand-computed results on synthetic rows covering ties, nulls, boundary values and midnight.

Times are minute offsets from noon on Sunday, 30 March 2025, so minute 720 starts both a new day and a new week.
"""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from typing import NamedTuple

import pytest

from ridelake.registry import get_all_jobs
from tests.support import (
    at,
    partition_values,
    reading,
    records,
    response,
    ride,
    snapshot,
    write_datasets,
)

SUNDAY = date(2025, 3, 30)
MONDAY = date(2025, 3, 31)
QUARTER_DEGREE_KM = 27.798732


class Case(NamedTuple):
    given: dict
    columns: str
    expected: list[tuple]


def seen(minute, ride_id=1, wait=5, **fields):
    return reading(at(minute), ride_id, wait, **fields)


def closed(minute, ride_id=1, wait=0, **fields):
    return seen(minute, ride_id, wait, is_open=False, **fields)


def listed(minute, park_id, park_name=None, **fields):
    return {
        "loaded_at": at(minute),
        "park_id": park_id,
        "park_name": park_name,
        **fields,
    }


def listed_with_coordinates(park_id, latitude, longitude, minute=0):
    return listed(minute, park_id, latitude=latitude, longitude=longitude)


def group(minute, company_id, *parks):
    return {
        "id": company_id,
        "parks": json.dumps(parks),
        "uploaded_at": at(minute),
        **partition_values(at(minute)),
    }


def make_upload(upload_id, file_name, *lines):
    partition_path = "/".join(map("=".join, partition_values(at()).items()))
    path = f"layer=bronze/source=queue_times/{partition_path}/{file_name}"
    return {
        "upload_id": upload_id,
        "path": path,
        "content": "\n".join(lines),
        "uploaded_at": at(upload_id),
    }


def delayed_snapshot(minute, uploaded_minute):
    return snapshot(1, at(minute), [], at(uploaded_minute))


TIMEZONE_ROWS = [
    listed(0, 1, timezone="Europe/Paris"),
    listed(5, 1),
    listed(0, 2, timezone="+02:00"),
]

CASES = {
    "current_park_directory": Case(
        {
            "park_history": [
                *(
                    listed(0, 1, "Old"),
                    listed(720, 1, "z"),
                    listed(720, 1, "B", company_id=5),
                ),
                *(
                    listed(720, 1, "a", company_id=5),
                    listed(730, 2),
                    listed(730, 2),
                    listed(730, None),
                ),
            ]
        },
        "park_id company_id park_name first_seen last_seen load_count is_listed",
        [
            (1, 5, "a", at(0), at(720), 2, False),
            (2, None, None, at(730), at(730), 1, True),
        ],
    ),
    "park_attribute_history": Case(
        {
            "park_history": [
                *(listed(minute, 1, "A") for minute in (0, 719, 719, 2000, 5000)),
                *(
                    listed(720, 1),
                    listed(720, 1, "B"),
                    listed(3000, 2),
                    listed(0, None),
                ),
            ]
        },
        "park_id version park_name valid_from valid_to load_count",
        [
            (1, 1, "A", at(0), at(720), 2),
            (1, 2, "B", at(720), at(2000), 1),
            (1, 3, "A", at(2000), None, 2),
            (2, 1, None, at(3000), None, 1),
        ],
    ),
    "park_list_changes": Case(
        {
            "park_history": [
                listed(*row)
                for row in [(0, 1), (0, 2), (719, 1), (719, 1), (720, None), (725, 2)]
            ]
        },
        "loaded_at park_id previous_loaded_at change",
        [
            (at(719), 2, at(0), "removed"),
            (at(720), 1, at(719), "removed"),
            (at(725), 2, at(720), "added"),
        ],
    ),
    "readings_with_park_asof": Case(
        {
            "park_history": [
                listed(5, 1, "A"),
                listed(5, 1, "B"),
                listed(721, 1),
                listed(0, None, "C"),
            ],
            "ride_history": [
                seen(4),
                seen(5),
                seen(720),
                seen(720),
                seen(721),
                seen(5, park_id=None),
            ],
        },
        "timestamp loaded_at park_name",
        [(at(4), None, None), (at(5), None, None), (at(721), at(721), None)]
        + [(at(minute), at(5), "B") for minute in (5, 720, 720)],
    ),
    "waits_by_park_name": Case(
        {
            "park_history": [
                listed(*row, "Docks")
                for row in [(0, 2), (900, 0), (900, 1), (950, None)]
            ],
            "ride_history": [
                seen(10),
                seen(10),
                seen(10, 2, -1),
                closed(10, 3, 99),
                seen(10, None, 30),
                closed(20),
            ],
            "park_requests": [
                {
                    "request_id": request_id,
                    "park_name": name,
                    "requested_at": at(minute),
                }
                for request_id, (name, minute) in enumerate(
                    [("Docks", 9), ("Docks", 10), ("Docks", 800), ("docks", 10)]
                )
            ],
        },
        "request_id park_id snapshot_time open_rides max_wait",
        [
            (0, 1, None, 0, None),
            (1, 1, at(10), 2, 30),
            (2, 1, at(20), 0, None),
            (3, None, None, 0, None),
        ],
    ),
    "ride_directory": Case(
        {
            "ride_history": [
                *(seen(0, ride_name="B", land_id=1), seen(0, ride_name="a"), closed(5)),
                *(seen(0, 2, is_open=None), seen(10, None)),
            ]
        },
        "ride_id ride_name land_id first_seen last_seen last_open name_count in_latest_snapshot",
        [
            (1, "a", None, at(0), at(5), at(0), 2, True),
            (2, None, None, at(0), at(0), None, 0, False),
        ],
    ),
    "ride_identity_chains": Case(
        {
            "ride_history": [
                *(
                    seen(0, 3, ride_name="A"),
                    seen(5, 2, ride_name="A"),
                    seen(9, 2, ride_name="B"),
                ),
                *(
                    seen(720, 4, ride_name="B"),
                    seen(1, 5, ride_name=""),
                    seen(1, 6, ride_name=""),
                ),
                *(seen(1, 6, ride_name="a"), seen(1, 1, ride_name="A", park_id=2)),
            ]
        },
        "ride_id lasting_ride_id id_count first_seen last_seen",
        [(i, 2, 3, at(0), at(720)) for i in (2, 3, 4)]
        + [(i, i, 1, at(1), at(1)) for i in (1, 5, 6)],
    ),
    "park_daily_summary": Case(
        {
            "bronze_queue": [
                snapshot(
                    1,
                    at(0),
                    [ride(1, 0), ride(2, 15), ride(2, 16), ride(3, 46, is_open=False)],
                ),
                snapshot(1, at(719), [ride(4, None), ride(5, -1), ride(6, "n/a")]),
                snapshot(1, at(720), [ride(None, 45, is_open=False)]),
                snapshot(None, at(0), [ride(1)]),
            ]
        },
        "day snapshots rides readings open_readings mean_wait max_wait"
        " none_count short_count medium_count long_count unknown_count",
        [
            (SUNDAY, 2, 5, 6, 5, 31 / 3, 16, 1, 2, 1, 1, 1),
            (MONDAY, 1, 0, 1, 0, None, None, 0, 0, 1, 0, 0),
        ],
    ),
    "ride_hourly_waits_upkeep": Case(
        {
            "ride_history": [seen(0, wait=45), seen(30, wait=46), seen(30, wait=-1)],
            "bronze_queue": [
                snapshot(1, at(minute), [ride(1, wait)])
                for minute, wait in [(30, 99), (59, 5), (60, 0)]
            ],
        },
        "hour_start readings mean_wait min_wait max_wait long_readings",
        [(at(0), 3, 32.0, 5, 46, 1), (at(60), 1, 0.0, 0, 0, 0)],
    ),
    "wait_rollup_by_geography": Case(
        {
            "park_history": [
                listed(0, 1, continent="Asia", country="Japan"),
                listed(5, 1, continent="Asia"),
            ],
            "ride_history": [
                seen(0, 1, 45),
                seen(0, 1, 46),
                seen(0, 1, 2, park_id=2),
                seen(0, 1, -1, park_id=3),
            ],
        },
        "level continent country park_id parks readings mean_wait max_wait long_share",
        [
            ("all", None, None, None, 2, 3, 31.0, 46, 1 / 3),
            ("continent", "Asia", None, None, 1, 2, 45.5, 46, 0.5),
            ("continent", "Unknown", None, None, 1, 1, 2.0, 2, 0.0),
            ("country", "Asia", "Unknown", None, 1, 2, 45.5, 46, 0.5),
            ("country", "Unknown", "Unknown", None, 1, 1, 2.0, 2, 0.0),
            ("park", "Asia", "Unknown", 1, 1, 2, 45.5, 46, 0.5),
            ("park", "Unknown", "Unknown", 2, 1, 1, 2.0, 2, 0.0),
        ],
    ),
    "top_rides_per_park": Case(
        {
            "ride_history": [
                seen(719, ride_id, wait)
                for ride_id, wait in enumerate([10, 30, 30, 20, 5, 1], 1)
            ]
            * 12
            + [seen(719, 7, 99)] * 11
            + [seen(720, 7, 99)]
        },
        "week_start rank ride_id readings",
        [
            (date(2025, 3, 24), rank, ride_id, 12)
            for rank, ride_id in enumerate([2, 3, 4, 1, 5], 1)
        ],
    ),
    "ride_wait_percentiles": Case(
        {
            "ride_history": [
                *(seen(0, 1, wait) for wait in [*range(1, 10), 999]),
                seen(0, 2, -1),
                seen(0, 2, 0),
            ]
        },
        "ride_id readings p50 p90 p99 max_wait",
        [(1, 10, 5, 9, 999, 999), (2, 1, 0, 0, 0, 0)],
    ),
    "park_crowd_calendar": Case(
        {
            "ride_history": [
                seen(0, 1, 10),
                seen(719, 1, 20),
                seen(720, 1, 15),
                seen(7 * 1440, 1, 40),
            ]
        },
        "day readings mean_wait crowd_level week_before_mean",
        [
            (SUNDAY, 2, 15.0, 7, None),
            (MONDAY, 1, 15.0, 7, None),
            (date(2025, 4, 6), 1, 40.0, 10, 15.0),
        ],
    ),
    # Daylight saving time starts in Paris at minute -660.
    "local_hour_wait_profile": Case(
        {
            "park_history": TIMEZONE_ROWS,
            "ride_history": [
                seen(-661),
                seen(-660),
                seen(600, wait=9),
                seen(0, park_id=2),
            ],
        },
        "park_id weekday local_hour mean_wait is_quietest",
        [(1, 7, 1, 5.0, True), (1, 7, 3, 5.0, False), (1, 1, 0, 9.0, True)],
    ),
    "park_opening_hours": Case(
        {
            "park_history": TIMEZONE_ROWS,
            "ride_history": [
                seen(-661),
                seen(599),
                seen(599, 2),
                seen(599, 2),
                closed(600),
                seen(0, park_id=2),
            ],
        },
        "park_id local_day zone opens_local closes_local peak_open_rides",
        [
            (1, SUNDAY, "Europe/Paris", "01:59", "23:59", 2),
            (2, SUNDAY, "UTC", "12:00", "12:00", 1),
        ],
    ),
    "ride_downtime_episodes": Case(
        {
            "ride_history": [
                *map(seen, (700, 745, 777)),
                *map(closed, (715, 730, 745, 761)),
                seen(765, is_open=None),
            ]
        },
        "closed_from closed_until readings was_open_before reopened_at down_minutes",
        [
            (at(715), at(730), 2, True, at(745), 30),
            (at(761), at(761), 1, False, None, None),
        ],
    ),
    "ride_uptime_daily": Case(
        {
            "ride_history": [
                seen(710, 1, 10),
                closed(718),
                seen(719, 1, 40),
                closed(719, 1, 99),
                closed(721),
            ]
        },
        "day observed_seconds open_seconds uptime weighted_wait",
        [
            (SUNDAY, 480, 420, 0.875, (300 * 10 + 120 * 40) / 420),
            (MONDAY, 300, 0, 0.0, None),
        ],
    ),
    "park_wide_closures": Case(
        {
            "ride_history": [
                *(
                    seen(710, i, park_id=park)
                    for park, count in [(1, 6), (2, 7), (3, 3)]
                    for i in range(count)
                ),
                *(
                    closed(time, i, park_id=park)
                    for park, time in [(1, 725), (2, 725), (3, 726)]
                    for i in range(3)
                ),
                *(closed(725, 3), seen(725, 3), seen(725, 9)),
            ]
        },
        "park_id timestamp previous_time open_before newly_closed open_now",
        [(1, at(725), at(710), 6, 3, 2)],
    ),
    "five_minute_wait_grid": Case(
        {"ride_history": [seen(696), closed(696, wait=9), seen(710, wait=None)]},
        "grid_time reading_time wait_time filled",
        [
            (at(700), at(696), 5, False),
            (at(705), at(696), 5, True),
            (at(710), at(710), None, False),
        ]
        + [(at(minute), at(710), None, True) for minute in (715, 720, 725, 730, 735)],
    ),
    "wait_spikes": Case(
        {
            "ride_history": [
                *(
                    seen(670, 1, 30),
                    seen(700, 1, 30),
                    seen(715, 1, 30),
                    seen(730, 1, 60),
                    seen(730, 1, 10),
                ),
                *(
                    seen(669, 2, 30),
                    seen(700, 2, 30),
                    seen(715, 2, 30),
                    seen(730, 2, 60),
                ),
                *(
                    seen(670, 3, 10),
                    seen(700, 3, 10),
                    seen(715, 3, 10),
                    seen(730, 3, 39),
                ),
            ]
        },
        "ride_id timestamp wait_time baseline_readings baseline_mean",
        [(1, at(730), 60, 3, 30.0)],
    ),
    "ride_wait_correlation": Case(
        {
            "ride_history": [
                seen(
                    600 + 60 * hour, ride_id, wait, land_id=None if ride_id == 5 else 1
                )
                for hour in range(6)
                for ride_id, wait in enumerate(
                    [hour, 20 - 2 * hour, 7, hour - 1, hour], 1
                )
            ]
        },
        "ride_a ride_b shared_hours correlation",
        [(1, 2, 6, -1.0), (1, 3, 6, None), (2, 3, 6, None)],
    ),
    "nearby_parks": Case(
        {
            "park_history": [
                *(
                    listed_with_coordinates(1, 0, 179.875),
                    listed_with_coordinates(2, 0, -179.875),
                    listed_with_coordinates(3, 0, 179.875),
                ),
                *(
                    listed_with_coordinates(3, 0, 0, minute=5),
                    listed_with_coordinates(4, 0, 179.375),
                ),
            ],
            "ride_history": [seen(0, 1, 10), seen(0, 1, 20), closed(0)],
        },
        "park_id rank neighbour_id distance_km neighbour_mean_wait",
        [
            *((1, 1, 3, 0.0, None), (1, 2, 2, QUARTER_DEGREE_KM, None)),
            *((2, 1, 1, QUARTER_DEGREE_KM, 15.0), (2, 2, 3, QUARTER_DEGREE_KM, None)),
            *((3, 1, 1, 0.0, 15.0), (3, 2, 2, QUARTER_DEGREE_KM, None)),
        ],
    ),
    # 0.044 degrees of latitude are 4.89 km, and 0.045 are 5.004 km.
    "resort_clusters": Case(
        {
            "park_history": [
                listed_with_coordinates(*row, 10)
                for row in [
                    (3, 0),
                    (2, 0.044),
                    (5, 0.088),
                    (1, 0.133),
                    (6, 91),
                    (7, None),
                ]
            ]
        },
        "park_id resort_id resort_size",
        [(1, 1, 1), (2, 2, 3), (3, 2, 3), (5, 2, 3)],
    ),
    "unknown_field_report": Case(
        {
            "lake_files": [
                make_upload(1, "a.json", '{"replaced": 1}'),
                make_upload(
                    2,
                    "a.json",
                    '{"Rides": [{"x": 1}], "rides": [{"x": null}, 3]}',
                    '{"park_id": "?", "y": 1}',
                ),
                make_upload(
                    3, "b.json", '{"lands": [{"x": 1, "rides": [{"x": 1}, {"x": 1}]}]}'
                ),
            ]
        },
        "level field_name object_count first_seen last_seen",
        [
            ("snapshot", "Rides", 1, at(2), at(2)),
            ("land", "x", 1, at(3), at(3)),
            ("ride", "x", 3, at(2), at(3)),
        ],
    ),
    "silver_cast_errors": Case(
        {
            "bronze_queue": [
                snapshot(
                    1, at(), [ride(1, 12.5, is_open=1), ride(2, "12.5"), ride(3, [1])]
                ),
                snapshot(
                    1,
                    at(),
                    [],
                    lands='[{"id": "", "rides": [{}, {}]}, {"id": "unused"}]',
                    hour="25",
                ),
            ],
            "bronze_parks": [group(0, 1, {"latitude": "48,125"})],
        },
        "source column_name raw_value row_count",
        [
            ("queue_times", "wait_time", "12.5", 2),
            ("queue_times", "is_open", "1", 1),
            ("queue_times", "land_id", "", 2),
            ("queue_times", "timestamp", "2025/03/30/25/00", 2),
            ("parks_metadata", "latitude", "48,125", 1),
        ],
    ),
    "parks_quality_summary": Case(
        {
            "bronze_parks": [
                group(
                    719,
                    1,
                    {"id": 1, "latitude": "90", "longitude": -180, "timezone": ""},
                    {"id": "?"},
                ),
                group(
                    719,
                    1,
                    {"id": 1, "latitude": 90.5, "longitude": 0},
                    {"latitude": 99, "timezone": "UTC"},
                ),
                group(720, None, {}),
            ]
        },
        "day company_id row_count park_count missing_id missing_coordinates missing_timezone off_globe complete_share",
        [(SUNDAY, 1, 3, 1, 1, 1, 1, 1, 1 / 3), (MONDAY, None, 1, 0, 1, 1, 1, 0, 0.0)],
    ),
    "bronze_silver_reconciliation": Case(
        {
            "bronze_queue": [
                snapshot(None, at(0), [None], lands='[{"rides": [7]}, {"rides": {}}]'),
                *(
                    snapshot(1, at(0), []),
                    snapshot(1, at(5), [{}]),
                    snapshot(1, at(15), [{}, {}]),
                ),
                snapshot(1, at(16), [{}]),
            ],
            "ride_history": [
                seen(-1),
                seen(0, park_id=None),
                seen(0, park_id=None),
                seen(10),
                seen(15),
            ],
        },
        "timestamp park_id bronze_rows bronze_rides silver_rows status",
        [
            (at(0), None, 1, 2, 2, "match"),
            (at(0), 1, 1, 0, 0, "match"),
            (at(5), 1, 1, 1, 0, "not_loaded"),
            (at(10), 1, 0, 0, 1, "no_source"),
            (at(15), 1, 1, 2, 1, "count_differs"),
        ],
    ),
    "merge_key_conflicts": Case(
        {
            "ride_history": [
                seen(0),
                seen(0, land_id=1),
                *[seen(0, None, None)] * 2,
                seen(5),
                seen(5),
                seen(5, 1, None),
            ]
        },
        "timestamp ride_id row_count variant_count conflicting min_wait max_wait",
        [(at(0), None, 2, 1, False, None, None), (at(5), 1, 3, 2, True, 5, 5)],
    ),
    "late_upload_report": Case(
        {
            "bronze_queue": [
                delayed_snapshot(0, 5),
                delayed_snapshot(719, 724.5),
                delayed_snapshot(720, 719.5),
            ]
        },
        "day snapshot_rows late_rows overtaken_rows max_delay_seconds",
        [(SUNDAY, 2, 1, 1, 330), (MONDAY, 1, 0, 0, -30)],
    ),
    "lookback_loss_report": Case(
        {
            "bronze_queue": [
                delayed_snapshot(0, 21),
                delayed_snapshot(1, 21),
                delayed_snapshot(2, 20.5),
                delayed_snapshot(16, 16),
            ]
        },
        "lookback_minutes snapshot_rows missed_rows missed_share",
        [
            (0, 4, 2, 0.5),
            (15, 4, 1, 0.25),
            (60, 4, 0, 0.0),
            (360, 4, 0, 0.0),
            (1440, 4, 0, 0.0),
            (10080, 4, 0, 0.0),
        ],
    ),
    "snapshot_gaps": Case(
        {
            "ride_history": [
                seen(0),
                seen(9.5),
                seen(19.5, None),
                seen(733),
                seen(733),
                seen(400, park_id=None),
            ]
        },
        "gap_start gap_end missed_polls",
        [(at(9.5), at(19.5), 1), (at(19.5), at(733), 141)],
    ),
    "stale_feed_report": Case(
        {
            "ride_history": [
                *(
                    seen(719, last_updated=at(719 - age_seconds / 60))
                    for age_seconds in (1800.5, 1801, -59, -59.5)
                ),
                *(seen(719), seen(720)),
            ]
        },
        "day row_count no_update_rows stale_rows future_rows max_age_seconds mean_age_seconds",
        [(SUNDAY, 5, 1, 1, 1, 1801, 870.5), (MONDAY, 1, 1, 0, 0, None, None)],
    ),
    "failing_parks": Case(
        {
            "api_responses": [
                *(
                    response(1, "<html>", 1, at(0)),
                    response(2, {}, 1, at(5)),
                    response(3, "", 1, at(5), status=500),
                ),
                *[response(4, [], 1, at(10))] * 2,
                *(
                    response(5, "", 1, at(720), status=404),
                    response(6, {}, 2, error="timed out"),
                ),
                *(response(7, [], 3, at(0)), response(8, {}, 3, at(5))),
            ]
        },
        "park_id last_landed failing_since fetches empty skipped failed",
        [(1, at(5), at(10), 2, 1, 1, 0), (2, None, at(0), 1, 0, 0, 1)],
    ),
    "park_coverage_gaps": Case(
        {
            "ride_history": [
                seen(0),
                *[seen(719, park_id=2)] * 2,
                seen(0, park_id=None),
                seen(720, park_id=3),
            ],
            "park_history": [listed(719, 1), listed(0, 3), listed(3000, 2)],
        },
        "day park_id problem row_count",
        [(SUNDAY, 2, "not_listed", 2), (SUNDAY, 3, "not_polled", 1)],
    ),
    "company_daily_waits": Case(
        {
            "park_history": [
                listed(5, 1, company_id=7),
                listed(719, 1, company_id=8),
                listed(719, 1),
            ],
            "ride_history": [
                seen(4),
                seen(5, 1, 45),
                seen(718, 1, 46),
                seen(719),
                seen(720, 1, 0),
                closed(720),
            ],
        },
        "company_id day parks readings mean_wait long_share",
        [(None, SUNDAY, 1, 1, 5.0, 0.0), (7, SUNDAY, 1, 2, 45.5, 0.5)]
        + [(8, SUNDAY, 1, 1, 5.0, 0.0), (8, MONDAY, 1, 1, 0.0, 0.0)],
    ),
    "ingest_run_timing": Case(
        {
            "api_responses": [
                response(0, [], time=at(minute), run_id=run_id)
                for run_id, minute in [
                    (1, 716),
                    (1, 716.5),
                    (1, 721),
                    (2, 720),
                    (3, 721),
                    (3, 725.5),
                ]
            ]
        },
        "run_id minute_folders seconds overran overlaps_earlier",
        [(1, 2, 300, True, False), (2, 1, 0, False, True), (3, 2, 270, False, False)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Map each selected report to a future holding its output rows.

    Jobs run concurrently because a single small job cannot saturate the cores.
    """
    jobs = get_all_jobs()

    def run_report(name, data_dir):
        return records(jobs[name](spark, write_datasets(data_dir, **CASES[name].given)))

    selected = (
        item
        for item in request.session.items
        if item.function is test_report_gives_the_expected_rows
    )
    with ThreadPoolExecutor(max_workers=4) as pool:
        report_names = [item.callspec.params["name"] for item in selected]
        return {
            name: pool.submit(run_report, name, tmp_path_factory.mktemp(name))
            for name in report_names
        }


@pytest.mark.parametrize("name", CASES)
def test_report_gives_the_expected_rows(results, name):
    actual = [
        tuple(row[column] for column in CASES[name].columns.split())
        for row in results[name].result()
    ]
    expected = [
        tuple(
            pytest.approx(value, abs=1e-6) if isinstance(value, float) else value
            for value in row
        )
        for row in sorted(CASES[name].expected, key=lambda row: list(map(str, row)))
    ]
    assert sorted(actual, key=lambda row: list(map(str, row))) == expected
