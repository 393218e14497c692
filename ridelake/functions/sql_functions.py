"""Feed parsers and conversions exposed as SQL functions for transform scripts and ad hoc queries."""

from __future__ import annotations

from pyspark.sql import SparkSession

from ridelake.functions import convert, waits
from ridelake.functions.records import parse_records
from ridelake.sources.feed import LAND_SHAPE, PARK_SHAPE, RIDE_SHAPE

# Maps each function signature to its body. Spark inlines the bodies, so calls add no runtime overhead.
_FUNCTIONS = {
    "json_lands(text STRING)": parse_records("text", LAND_SHAPE),
    "json_rides(text STRING)": parse_records("text", RIDE_SHAPE),
    "json_parks(text STRING)": parse_records("text", PARK_SHAPE),
    "as_decimal(text STRING)": convert.decimal("text"),
    "as_instant(text STRING)": convert.instant("text"),
    "folder_time(year STRING, month STRING, day STRING, hour STRING, minute STRING)": convert.folder_time(),
    "wait_category(minutes BIGINT)": waits.wait_category_sql("minutes"),
}


def register_sql_functions(spark: SparkSession) -> None:
    """Register the SQL functions in the session if they are not already registered."""
    last_function_name = next(reversed(_FUNCTIONS)).partition("(")[0]
    if not spark.catalog.functionExists(last_function_name):
        for signature, body in _FUNCTIONS.items():
            spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
