"""Feed definitions: the two source names and the schemas of their JSON payloads."""

from __future__ import annotations

from ridelake.functions.clock import MINUTE
from ridelake.functions.records import BOOLEAN, INTEGER, NUMBER_TEXT, TEXT, RecordSchema

QUEUE_SOURCE = "queue_times"
PARKS_SOURCE = "parks_metadata"
SOURCES = (QUEUE_SOURCE, PARKS_SOURCE)

POLL_INTERVAL = 5 * MINUTE

# The schema of each JSON object; unknown fields are ignored.
RIDE_SHAPE: RecordSchema = {
    "id": INTEGER,
    "name": TEXT,
    "is_open": BOOLEAN,
    "wait_time": INTEGER,
    "last_updated": TEXT,
}
LAND_SHAPE: RecordSchema = {"id": INTEGER, "name": TEXT, "rides": RIDE_SHAPE}
SNAPSHOT_SHAPE: RecordSchema = {
    "park_id": INTEGER,
    "lands": LAND_SHAPE,
    "rides": RIDE_SHAPE,
}
PARK_SHAPE: RecordSchema = {
    "id": INTEGER,
    "name": TEXT,
    "continent": TEXT,
    "country": TEXT,
    "latitude": NUMBER_TEXT,
    "longitude": NUMBER_TEXT,
    "timezone": TEXT,
}
GROUP: RecordSchema = {"id": INTEGER, "name": TEXT, "parks": PARK_SHAPE}
