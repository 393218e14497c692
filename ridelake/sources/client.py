"""HTTP client that fetches the feed's documents from within Spark tasks."""

from __future__ import annotations

import time
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from http import HTTPStatus
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ridelake.session import pickle_module_by_value
from ridelake.sources.datasets import SCHEMAS

pickle_module_by_value(__name__)


@dataclass(frozen=True)
class FeedClient:
    """A feed client with concurrency and retry limits. Defaults match the feed's endpoints and fair-use limits."""

    base_url: str
    list_path: str = "parks.json"
    snapshot_path: str = "parks/{park_id}/queue_times.json"
    connections: int = 10
    attempts: int = 3
    pause_seconds: float = 2
    timeout_seconds: float = 10

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        """Fetch one response per request row (``response_id``, ``run_id``, ``source`` and a nullable ``park_id``).

        Each task opens one connection at a time, so the task count caps the load on the feed regardless of cluster
        size. Every action on the result sends the requests again, so materialize it before use.
        """
        schema = StructType.fromDDL(SCHEMAS["api_responses"])
        arrow_schema = to_arrow_schema(schema)

        def fetch_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for request in batch.to_pylist():
                    yield pa.RecordBatch.from_pylist(
                        [request | self.outcome(request["park_id"])], arrow_schema
                    )

        return requests_df.repartition(self.connections, "response_id").mapInArrow(
            fetch_batches, schema
        )

    def outcome(self, park_id: int | None) -> dict[str, object]:
        """Fetch a park's snapshot, or the park list if ``park_id`` is None. Only transport errors are retried."""
        path = (
            self.list_path
            if park_id is None
            else self.snapshot_path.format(park_id=park_id)
        )
        for attempt in range(1, self.attempts + 1):
            result = self.get(f"{self.base_url.rstrip('/')}/{path}")
            if "error" not in result or attempt == self.attempts:
                return result | {"attempts": attempt, "fetched_at": datetime.now(UTC)}
            time.sleep(self.pause_seconds)
        raise ValueError("at least one attempt is needed")

    def get(self, url: str) -> dict[str, object]:
        """Send a GET request and return its ``status`` (plus ``body`` on success), or a transport ``error``."""
        try:
            with urlopen(url, timeout=self.timeout_seconds) as response:
                # Responses from a local file mirror of the feed have no HTTP status.
                return {
                    "status": response.status or HTTPStatus.OK,
                    "body": response.read().decode(errors="replace"),
                }
        except HTTPError as exc:
            return {"status": exc.code}
        except (OSError, HTTPException) as exc:
            return {"error": f"{type(exc).__name__}: {exc}"}
