"""Helpers for an object store's upload log, with columns ``upload_id``, ``path``, ``content`` and ``uploaded_at``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ridelake.functions.sql_text import literal
from ridelake.operators.keyed import greatest_per_key
from ridelake.sources.feed import SOURCES
from ridelake.sources.lake import FOLDER_COLUMNS, BRONZE_LAYER, MINUTE_FOLDER_PATTERN

_DATA_PATH_PATTERN = literal(
    rf"^{BRONZE_LAYER}/source=({'|'.join(SOURCES)})/{MINUTE_FOLDER_PATTERN}/[^/]+\.json\z"
)


def get_live_files(uploads_df: DataFrame) -> DataFrame:
    """Return the latest upload per path with its ``source`` and partition values, which are null for non-data paths."""
    latest_df = greatest_per_key(
        uploads_df, ["path"], ["upload_id", "uploaded_at", "content"]
    )
    return with_partition_columns(latest_df)


def with_partition_columns(files_df: DataFrame) -> DataFrame:
    """Add the ``source`` and partition columns parsed from ``path``."""
    capture_groups = enumerate(("source", *FOLDER_COLUMNS), start=1)
    return files_df.selectExpr(
        "*",
        *(
            f"nullif(regexp_extract(path, {_DATA_PATH_PATTERN}, {group}), '') AS {name}"
            for group, name in capture_groups
        ),
    )


def get_live_files_for_source(uploads_df: DataFrame, source: str) -> DataFrame:
    """Return the latest upload of each data file in ``source``."""
    return get_live_files(uploads_df).filter(col("source") == source)
