"""Read the Parquet datasets in a data directory with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.functions.sql_text import identifier
from ridelake.sources.storage import HadoopFolder

_PARTITION_SCHEMA = "year STRING, month STRING, day STRING, hour STRING, minute STRING"

SCHEMAS = {
    "api_responses": (
        "response_id BIGINT, run_id BIGINT, source STRING, park_id BIGINT, status INT, body STRING,"
        " error STRING, attempts INT, fetched_at TIMESTAMP"
    ),
    "lake_files": "upload_id BIGINT, path STRING, content STRING, uploaded_at TIMESTAMP",
    "bronze_queue": f"park_id BIGINT, lands STRING, rides STRING, {_PARTITION_SCHEMA}, uploaded_at TIMESTAMP",
    "bronze_parks": f"id BIGINT, name STRING, parks STRING, {_PARTITION_SCHEMA}, uploaded_at TIMESTAMP",
    "ride_history": (
        "timestamp TIMESTAMP, park_id BIGINT, land_id BIGINT, land_name STRING, ride_id BIGINT,"
        " ride_name STRING, is_open BOOLEAN, wait_time BIGINT, last_updated TIMESTAMP"
    ),
    "park_history": (
        "company_id BIGINT, company_name STRING, park_id BIGINT, park_name STRING, continent STRING,"
        " country STRING, latitude DOUBLE, longitude DOUBLE, timezone STRING, loaded_at TIMESTAMP"
    ),
    "park_requests": "request_id BIGINT, park_name STRING, requested_at TIMESTAMP",
}
JSON_DATASETS = ("api_responses", "lake_files", "bronze_queue", "bronze_parks")
# The column that defines each dataset's arrival order.
ARRIVAL_COLUMNS = {
    "api_responses": "fetched_at",
    "bronze_queue": "uploaded_at",
    "bronze_parks": "uploaded_at",
    "ride_history": "timestamp",
}

# Optional session config key: the number of partitions to spread JSON documents over before parsing.
PARSING_TASKS_KEY = "spark.ridelake.json.parsingTasks"


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of a dataset, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a full dataset with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(dataset_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset of JSON documents, optionally repartitioned for parsing.

    JSON compresses so well that a file too small for Spark to split can still take seconds to parse. Set
    ``PARSING_TASKS_KEY`` for such files; otherwise the rows are parsed in their input partitions.
    """
    df = read_dataset(spark, data_dir, name)
    num_tasks = spark.conf.get(PARSING_TASKS_KEY, None)
    return df.repartition(int(num_tasks)) if num_tasks else df


def documents_query(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the SQL equivalent of ``read_documents`` for use in a view definition."""
    num_tasks = spark.conf.get(PARSING_TASKS_KEY, None)
    hint = f"/*+ REPARTITION({int(num_tasks)}) */" if num_tasks else ""
    return f"SELECT {hint} * FROM parquet.{identifier(HadoopFolder(spark, data_dir).path(f'{name}.parquet'))}"
