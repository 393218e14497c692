"""Corpus table schemas and loading, plus helpers for passing rows through an operator regardless of extra columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    shiftrightunsigned,
    to_json,
    xxhash64,
)

from ridelake.operators.keyed import top_n_per_key
from ridelake.sources.datasets import dataset_path
from ridelake.sources.workspace import generate_unique_name

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "benchmark": "item_id BIGINT, text STRING",
    "labels": "doc_id BIGINT, quality BIGINT, toxic BIGINT",
}

SAMPLE_HASH_BITS = 60


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(dataset_path(data_dir, name))


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column), lit(""))


def held_out(folds: int, fold: int) -> Column:
    """Return whether a row is in the test fold, based on the CRC-32 of ``doc_id``. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def draw(seed: int) -> Column:
    """Return a uniform sampling hash in ``[0, 2 ** SAMPLE_HASH_BITS)``, stable across runs and partitionings."""
    return shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", text_or_empty()), 64 - SAMPLE_HASH_BITS
    )


def doc_key_columns() -> list[Column]:
    """Return the document key: ``doc_id`` plus a text ``checksum`` that disambiguates null or duplicate ids."""
    return [
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(text_or_empty()).alias("checksum"),
    ]


def packed(docs: DataFrame) -> DataFrame:
    """Return the document key columns, with all original columns nested in a ``row`` struct."""
    return docs.select(*doc_key_columns(), F.struct("*").alias("row"))


def select_one_row_per_key(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each of the distinct ``selected_keys``, breaking ties on the non-text columns."""
    # A single non-null key lets the window and the join share one shuffle of the text data.
    key = F.struct("doc_id", "checksum").alias("key")
    tiebreaker = to_json(col("row").dropFields("text"))
    deduplicated = top_n_per_key(
        packed(docs).select(key, "row"), ["key"], [tiebreaker], 1
    )
    return deduplicated.join(selected_keys.select(key), "key").select("row.*")


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate ``struct`` once and add its fields as top-level columns, replacing any with the same name."""
    temp_col = generate_unique_name("fields")
    struct_df = df.withColumn(temp_col, struct)
    return struct_df.withColumns(
        {
            name: col(temp_col)[name]
            for name in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)
