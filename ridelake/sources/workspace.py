"""Room for intermediate results in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ridelake.session import default_setting


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="ridelake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def generate_unique_name(prefix: str) -> str:
    """Append a UUID to ``prefix`` to make it unique across runs."""
    return f"{prefix}_{uuid4().hex}"


def new_workspace(spark: SparkSession, prefix: str) -> str:
    """Return a unique working folder path for one job run."""
    return f"{get_shared_folder(spark)}/{generate_unique_name(prefix)}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so that they survive executor loss.

    Upstream shuffle files are no longer needed afterwards, so Spark is asked to clean them up immediately.
    """
    get_shared_folder(rows.sparkSession)
    # A query captures this setting when it is created, so it need not stay set during execution.
    with default_setting(
        rows.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        df = rows.select("*")
    return df.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions and unpersist on exit. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
