"""Generate small datasets with frequent edge cases. All data, including the corrupted text, is synthetic.

Values are drawn from small pools, so ties, duplicates and boundary values are common. Timestamps cluster around
midnight and daylight saving transitions, and are not always aligned to the minute.
"""

import json
from datetime import UTC, datetime, timedelta
from random import Random

from tests.support import partition_values

NAMES = [
    "Loop",
    "loop",
    "Loop ",
    "",
    "[2]",
    '{"a":1}',
    "~Tilde",
    "true",
    "12.5",
    'Say "[hi]"',
    "a\nb",
    "é",
    "𝄞",
    "ｚ",
]
EDGE_CASE_VALUES = [
    None,
    {"en": "x"},
    [1],
    "",
    "n/a",
    12.5,
    7.0,
    True,
    " 5",
    "5\n",
    2**63,
    -(2**63),
    "0x1A",
]
TIMESTAMPS = [
    "2025-03-30T01:30:00.000Z",
    "2025-03-09T02:30:00",
    "2025-03-30T10:00:00+05:30",
    "2025-03-30 10:00-0200",
    "2025-03-30T10:00Z",
    "2025-03-30",
    "2025-02-30T10:00:00Z",
    "30/03/2025 10:00",
    "2025",
]
EDGE_CASE_BODIES = [
    None,
    "",
    "<html>",
    "{}",
    "[]",
    " [ ]\n",
    "null",
    "false",
    "0",
    "-0.0",
    '""',
    '"0"',
    "true",
    "7",
]
EDGE_CASE_BODIES += [
    '{"rides": []} x',
    '{"rides": []}{}',
    "{'rides': []}",
    '{"rides": [',
    "[1], [2]",
    "[null]",
]
EDGE_CASE_BODIES += ['{"x": 1, "x": 2, "rides": [{"~": 1}, "{}"], "parks": [{"7": 1}]}']
TIMEZONES = [
    "Europe/Paris",
    "America/New_York",
    "Asia/Kathmandu",
    "UTC",
    "europe/paris",
    "+02:00",
    "PST",
    "",
    None,
]
COORDINATES = [
    (10.0, 179.99),
    (10.0, -179.98),
    (10.03, 179.97),
    (90.0, 0.0),
    (89.99, 120.0),
    (48.0, 2.0),
    (48.0, 2.0),
]
COORDINATES += [
    (48.04, 2.0),
    (48.07, 2.01),
    (48.3, 2.1),
    (0.0, 0.0),
    (0.0, 0.02),
    (91.0, 5.0),
    (None, 5.0),
]
PARK_IDS = [1, 1, 1, 2, 3, -4, 5_000_000_000, None]


def _midnight(month, day):
    return datetime(2025, month, day, tzinfo=UTC)


class _DatasetGenerator(Random):
    def mostly(self, default, edge_cases=EDGE_CASE_VALUES, edge_case_rate=0.06):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def some(self, factory, max_size):
        items = [
            self.mostly(factory(), [None, 3, "text", '{"id":1}', [{"id": 1}]])
            for _ in range(self.randint(0, max_size))
        ]
        return self.mostly(items, [None, {}, factory(), "none", "[]", "5", 5], 0.1)

    def fields(self, **fields):
        record = {
            name: self.mostly(value)
            for name, value in fields.items()
            if self.random() > 0.04
        }
        return record | self.mostly(
            {},
            [{"Name": "x"}, {"extra": None}, {"[0]": {"id": 1}}, {"1": 1.5}, {"": 0}],
            0.1,
        )

    def ride(self):
        return self.fields(
            id=self.choice([1, 2, 3, "3", "+4", "007"]),
            name=self.choice([*NAMES, 360]),
            is_open=self.mostly(self.random() < 0.8, ["TRUE", "False", "yes", 1], 0.1),
            wait_time=self.choice([-1, 0, 1, 15, "15", 16, 45, 46]),
            last_updated=self.mostly(TIMESTAMPS[0], TIMESTAMPS, 0.3),
        )

    def snapshot(self):
        def generate_land():
            return self.fields(
                id=self.choice([1, "2"]),
                name=self.choice(NAMES),
                rides=self.some(self.ride, 3),
            )

        return self.fields(
            lands=self.some(generate_land, 2), rides=self.some(self.ride, 3)
        )

    def park(self):
        latitude, longitude = self.choice(COORDINATES)
        return self.fields(
            id=self.choice([*PARK_IDS, "2"]),
            name=self.choice([*NAMES, 12.5]),
            continent=self.choice(["Europe", "Asia"]),
            country=self.choice(NAMES),
            latitude=self.mostly(latitude, ["48,1", ".5", "1e1", "NaN", "12d"], 0.2),
            longitude=str(longitude),
            timezone=self.choice(TIMEZONES),
        )

    def group(self):
        parks_field = self.mostly({"parks": self.some(self.park, 5)}, [{}], 0.2)
        return self.fields(
            id=self.choice(PARK_IDS), name=self.choice(NAMES), **parks_field
        )

    def stamped(self):
        return self.snapshot() | self.fields(park_id=self.choice([*PARK_IDS, "3"]))

    def text(self, value, indent=None):
        return json.dumps(value, ensure_ascii=self.random() < 0.5, indent=indent)

    def minute(self):
        day = self.choice(
            [_midnight(3, 30), _midnight(3, 31), _midnight(3, 31), _midnight(4, 2)]
        )
        return day + timedelta(minutes=self.choice([-5, -1, 0, 5, 30, 60, 85, 90, 95]))

    def folder(self):
        partition_time = self.minute()
        partition = partition_values(partition_time)
        unpadded = {name: str(int(value)) for name, value in partition.items()}
        invalid = [
            partition | override
            for override in (
                {"hour": "24"},
                {"month": "04", "day": "31"},
                {"minute": "t %41+:"},
            )
        ]
        delay = timedelta(seconds=self.choice([-0.5, 20, 20, 300, 300.5, 320, 90_000]))
        return (
            self.mostly(partition, [unpadded, unpadded, *invalid], 0.2),
            partition_time + delay,
        )

    def repeated(self, rows):
        rows = list(rows)
        rows += self.choices(rows, k=len(rows) // 10)
        self.shuffle(rows)
        return rows

    def responses(self):
        for run_id in range(24):
            run_start = self.minute()
            for index in range(12):
                if index < 2:
                    source = "parks_metadata"
                    park_id = None
                    payload = self.some(self.group, 5)
                else:
                    source = self.mostly("queue_times", ["show_times"])
                    park_id = self.choice(PARK_IDS)
                    payload = self.choice(
                        [
                            self.snapshot(),
                            self.snapshot(),
                            self.stamped(),
                            self.some(self.stamped, 3),
                        ]
                    )
                yield {
                    "response_id": 100 * run_id + index,
                    "run_id": run_id,
                    "source": source,
                    "park_id": park_id,
                    "status": self.mostly(200, [None, 199, 299, 300, 404, 404], 0.15),
                    "body": self.mostly(
                        self.text(payload, self.choice([None, 1])),
                        EDGE_CASE_BODIES,
                        0.2,
                    ),
                    "error": self.mostly(None, ["", "timed out"]),
                    "attempts": self.randint(1, 3),
                    "fetched_at": run_start
                    + timedelta(
                        seconds=self.choice([0, 0, 1.5, 59, 60, 300, 301.5, 302])
                    ),
                }

    def uploads(self):
        for upload_id in self.sample(range(1000), 200):
            source, factory = self.choice(
                [("queue_times", self.stamped), ("parks_metadata", self.group)]
            )
            partition, uploaded_at = self.folder()
            segments = [
                "layer=bronze",
                f"source={source}",
                *(f"{name}={value}" for name, value in partition.items()),
            ]
            path = "/".join([*segments, self.choice(["a.json", "b.json", "_c.json"])])
            invalid_paths = [
                path + ".tmp",
                "/".join([*segments[:-1], "a.json"]),
                path.replace(source, "other"),
                "old/" + path,
            ]
            lines = [
                self.mostly(self.text(factory()), EDGE_CASE_BODIES[1:], 0.2)
                for _ in range(self.randint(0, 4))
            ]
            yield {
                "upload_id": upload_id,
                "path": self.mostly(path, invalid_paths),
                "content": self.choice(["\n", "\r\n", "\n \n"]).join(lines),
                "uploaded_at": uploaded_at,
            }

    def bronze(self, **factories):
        for _ in range(150):
            partition, uploaded_at = self.folder()
            yield {
                name: factory() for name, factory in factories.items()
            } | partition | {"uploaded_at": uploaded_at}

    def array_text(self, factory):
        return lambda: self.mostly(
            self.text(factory()), [None, "[{}] x", "[{}", "[{'id': 1}]"]
        )

    def readings(self):
        for day in (
            _midnight(3, day_of_month) for day_of_month in (9, 15, 16, 23, 24, 30, 31)
        ):
            for park_id in self.sample(PARK_IDS[2:], 4):
                poll_time = day - timedelta(hours=self.choice([1, 6]))
                base_wait = self.choice([0, 10, 50])
                while poll_time <= day + timedelta(minutes=90):
                    yield from self.poll(poll_time, park_id, base_wait)
                    poll_time += timedelta(
                        minutes=self.mostly(
                            5, [0.005, 0.995, 4, 10, 15, 16, 30, 31, 120], 0.3
                        )
                    )
        yield {"timestamp": _midnight(3, 31) + timedelta(minutes=90)}

    def poll(self, poll_time, park_id, base_wait):
        open_probability = self.mostly(0.9, [0.1], 0.15)
        for ride_id in self.choices([1, 2, 3, 4, 5, 6, 63, 64, -2, None], k=12):
            age = timedelta(seconds=self.choice([0, -59.5, -60, 1800.5, 1801]))
            yield {
                "timestamp": poll_time,
                "park_id": park_id,
                "land_id": self.mostly(1, [None, 2], 0.3),
                "land_name": self.choice([None, *NAMES[:3]]),
                "ride_id": ride_id,
                "ride_name": self.mostly(
                    self.choice([NAMES[(ride_id or 0) % len(NAMES)], "", None]),
                    NAMES,
                    0.01,
                ),
                "is_open": self.mostly(self.random() < open_probability, [None]),
                "wait_time": (
                    5
                    if ride_id == 6
                    else self.mostly(
                        base_wait, [None, -1, 15, 16, 30, 40, 45, 46, 100], 0.2
                    )
                ),
                "last_updated": self.mostly(poll_time - age, [None]),
            }

    def parks(self):
        load_times = [
            _midnight(3, day) + timedelta(minutes=offset)
            for day in (9, 16, 30, 31)
            for offset in (-5, 0, 60)
        ]
        for park_id in [*PARK_IDS[2:5], None, *range(10, 30)]:
            attributes = {}
            for loaded_at in sorted(self.choices(load_times, k=14)):
                if not attributes or self.random() < 0.3:
                    attributes = {
                        "company_id": self.choice([None, 1, 2]),
                        "company_name": self.choice([None, "A"]),
                        "park_name": self.choice(
                            [None, *NAMES] if park_id in PARK_IDS else [None, "Loop"]
                        ),
                        "continent": self.choice([None, "Unknown", "Europe"]),
                        "country": self.choice([None, *NAMES[-2:]]),
                        "timezone": self.mostly(
                            self.choice(TIMEZONES[:3]), TIMEZONES, 0.5
                        ),
                        **dict(
                            zip(
                                ("latitude", "longitude"),
                                self.choice(COORDINATES),
                                strict=True,
                            )
                        ),
                    }
                yield attributes | {"park_id": park_id, "loaded_at": loaded_at}
        yield {"loaded_at": _midnight(3, 20)}

    def requests(self):
        for request_id in range(200):
            requested_at = self.minute() - timedelta(days=self.choice([0, 0, 15, 40]))
            park_name = self.choice([None, "?", *NAMES])
            yield {
                "request_id": request_id,
                "park_name": park_name,
                "requested_at": requested_at,
            }


def generate_datasets(seed):
    """Return the generated rows for every dataset, keyed by dataset name."""
    generator = _DatasetGenerator(seed)
    return {
        "api_responses": generator.repeated(generator.responses()),
        "lake_files": list(generator.uploads()),
        "bronze_queue": generator.repeated(
            generator.bronze(
                park_id=lambda: generator.choice(PARK_IDS),
                lands=generator.array_text(lambda: generator.snapshot().get("lands")),
                rides=generator.array_text(lambda: generator.some(generator.ride, 4)),
            )
        ),
        "bronze_parks": generator.repeated(
            generator.bronze(
                id=lambda: generator.choice([None, 1, 2]),
                name=lambda: generator.choice([None, *NAMES]),
                parks=generator.array_text(lambda: generator.some(generator.park, 4)),
            )
        ),
        "ride_history": generator.repeated(generator.readings()),
        "park_history": generator.repeated(generator.parks()),
        "park_requests": list(generator.requests()),
    }
