"""Helpers for building small test inputs and comparing results."""

import json
import math
from contextlib import contextmanager, redirect_stdout, suppress
from datetime import UTC, datetime, timedelta
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from ridelake.sources.datasets import SCHEMAS, dataset_path
from ridelake.sources.objects import ObjectStore

START = datetime(2025, 3, 30, 12, tzinfo=UTC)

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}
_JSON_COLUMNS = {"record", "lands", "rides", "parks"}


def at(minutes=0.0, days=0):
    return START + timedelta(minutes=minutes, days=days)


def partition_values(time):
    return dict(
        zip(
            ("year", "month", "day", "hour", "minute"),
            f"{time:%Y %m %d %H %M}".split(),
            strict=True,
        )
    )


def ride(ride_id, wait=5, **fields):
    return {
        "id": ride_id,
        "name": f"Ride {ride_id}",
        "is_open": True,
        "wait_time": wait,
        **fields,
    }


def snapshot(park_id, time, rides, uploaded_at=None, **fields):
    """Build a ``bronze_queue`` row."""
    row = {
        "park_id": park_id,
        "rides": json.dumps(rides),
        "uploaded_at": uploaded_at or time,
    }
    return row | partition_values(time) | fields


def response(response_id, body, park_id=None, time=START, **fields):
    """Build an ``api_responses`` row: a queue snapshot if ``park_id`` is given, otherwise a park list."""
    return {
        "response_id": response_id,
        "run_id": 1,
        "source": "parks_metadata" if park_id is None else "queue_times",
        "park_id": park_id,
        "status": 200,
        "body": body if isinstance(body, str) else json.dumps(body),
        "attempts": 1,
        "fetched_at": time,
    } | fields


def reading(time, ride_id=1, wait=5, **fields):
    """Build a ``ride_history`` row."""
    return {
        "timestamp": time,
        "park_id": 1,
        "ride_id": ride_id,
        "is_open": True,
        "wait_time": wait,
    } | fields


def _make_lake_file(time, name, lines, source):
    path = "/".join(
        [
            "layer=bronze",
            f"source={source}",
            *map("=".join, partition_values(time).items()),
            name,
        ]
    )
    return path, "\n".join(
        line if isinstance(line, str) else json.dumps(line) for line in lines
    )


def upload(lake_root, time, name, *lines, source="queue_times"):
    """Write a file directly to the lake, simulating an external collector."""
    path, content = _make_lake_file(time, name, lines, source)
    file = Path(lake_root, path)
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_text(content)
    return file


def store(lake, time, name, *lines, source="queue_times"):
    """Write a file to the lake through ``Lake.store``."""
    lake.store(
        lake.spark.createDataFrame(
            [_make_lake_file(time, name, lines, source)], ["path", "content"]
        ).coalesce(1)
    )


def write_feed(folder, groups, snapshots):
    """Write a park list and each park's snapshot as JSON files, and return their base URL."""
    documents = {"parks.json": groups} | {
        f"parks/{park}/queue_times.json": body for park, body in snapshots.items()
    }
    for name, document in documents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(json.dumps(document))
    return folder.as_uri()


def _to_arrow_table(dataset, rows):
    fields = (field.split() for field in SCHEMAS[dataset].split(","))
    return pa.Table.from_pylist(
        list(rows), pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    )


def make_dataframe(spark, dataset, rows):
    """Create a DataFrame with the schema of ``dataset``, filling missing fields with null."""
    return spark.createDataFrame(_to_arrow_table(dataset, rows))


def write_datasets(folder, files=1, **rows):
    """Write every dataset under ``folder``, splitting its rows round-robin across ``files`` Parquet files."""
    for dataset in SCHEMAS:
        dataset_dir = Path(dataset_path(folder, dataset))
        dataset_dir.mkdir()
        for i in range(files):
            pq.write_table(
                _to_arrow_table(dataset, rows.get(dataset, ())[i::files]),
                dataset_dir / f"{i}.parquet",
            )
    return str(folder)


def records(rows):
    """Collect a DataFrame as a list of dicts, with timestamps in UTC."""
    return rows.toArrow().to_pylist()


def values(rows, *columns):
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    tuples = (
        tuple(record.values()) for record in records(rows.select(*columns or "*"))
    )
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def get_file_mtimes(folder):
    """Map the path of every file under ``folder`` to its modification time."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def count_requests(lake):
    """Start counting the object store requests made by the lake's tasks, and return a getter for the counts."""
    counters = {
        name: lake.spark.sparkContext.accumulator(0)
        for name in ("children", "read", "replace")
    }

    def instrument(name):
        def wrapper(store, *args):
            counters[name].add(1)
            return getattr(ObjectStore, name)(store, *args)

        return wrapper

    lake.objects = type(
        "Counting", (ObjectStore,), {name: instrument(name) for name in counters}
    )(lake.objects.root)
    return lambda: {name: counter.value for name, counter in counters.items()}


def run_sql(query, data_dir, datasets=SCHEMAS):
    """Run a DuckDB query over the datasets in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as conn:
        for dataset in datasets:
            path = Path(dataset_path(data_dir, dataset))
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(dataset)
        return conn.sql(query).to_arrow_table()


def _normalize_table(table):
    """Drop time zones, canonicalize JSON and sort the rows by all columns, float columns last."""

    def normalize_json(text):
        with suppress(TypeError, ValueError):
            return json.dumps(json.loads(text), sort_keys=True)
        return text

    def normalize_column(name, column):
        if name in _JSON_COLUMNS and pa.types.is_string(column.type):
            return pa.array(map(normalize_json, column.to_pylist()), pa.string())
        return (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )

    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    table = pa.table(
        {name: normalize_column(name, table[name]) for name in table.column_names}
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _is_close(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-12, abs_tol=1e-9)
    return one == other


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""

    def get_dtypes(table):
        return [
            (field.name, str(field.type).partition("[")[0]) for field in table.schema
        ]

    assert get_dtypes(actual) == get_dtypes(
        expected
    ), f"\n{get_dtypes(actual)}\nshould be\n{get_dtypes(expected)}"
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    if actual.equals(expected):
        return
    for row, expected_row in zip(
        actual.to_pylist(), expected.to_pylist(), strict=False
    ):
        assert all(
            map(_is_close, row.values(), expected_row.values())
        ), f"\n{row}\nshould be\n{expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows should be {expected.num_rows}"


def get_physical_plan(rows):
    """Return the formatted physical plan. After an action, it reflects adaptive query execution (AQE) changes."""
    with redirect_stdout(StringIO()) as output:
        rows.explain("formatted")
    return output.getvalue()


@contextmanager
def settings(spark, chosen):
    """Override Spark session settings for the duration of a ``with`` block."""
    original_conf = {name: spark.conf.get(name, None) for name in chosen}
    for name, value in chosen.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
