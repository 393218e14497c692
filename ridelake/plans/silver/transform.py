"""Bronze-to-silver transforms. Each is a single SQL script shared by all load types."""

from __future__ import annotations

import re
from dataclasses import dataclass
from importlib.resources import files
from string import Template

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, when

from ridelake.functions.sql_functions import register_sql_functions
from ridelake.functions.sql_text import run_query
from ridelake.plans.silver.tables import PARKS_LAYOUT, QUEUE_LAYOUT
from ridelake.sources.day_table import RAW_VALUES, TableLayout


@dataclass(frozen=True)
class Transform:
    """A SQL script and the layout of its target table.

    The first statement selects the target rows from ``$source``; rows with a non-null ``raw_values`` are
    quarantined. The remaining statements run after the write and may reference the table name as ``$destination``
    and its stored data as ``$stored``. Statements are terminated by a semicolon at the end of a line.
    """

    script: str
    layout: TableLayout

    def query(self, source: str) -> str:
        """Render the first statement with ``source`` as its input table."""
        return self._statements()[0].substitute(source=source)

    def follow_up(self, destination: str, stored: str) -> list[str]:
        """Render the post-write statements that publish the stored rows as ``destination``."""
        return [
            statement.substitute(destination=destination, stored=stored)
            for statement in self._statements()[1:]
        ]

    def apply(self, bronze_df: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Transform ``bronze_df`` without a shuffle, returning valid and invalid rows with ``passthrough_columns``."""
        register_sql_functions(bronze_df.sparkSession)
        return run_query(bronze_df, self.query).select(
            *self.layout.columns, *passthrough_columns, RAW_VALUES
        )

    def good_rows(self, bronze_df: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Transform ``bronze_df`` and return only the valid rows.

        Filters with ``explode`` because Spark would push a plain filter below the conversions and evaluate them twice.
        """
        explode_if_valid = explode(when(col(RAW_VALUES).isNull(), array(lit(True))))
        return (
            self.apply(bronze_df, *passthrough_columns)
            .withColumn(RAW_VALUES, explode_if_valid)
            .drop(RAW_VALUES)
        )

    def _statements(self) -> list[Template]:
        return [
            Template(sql)
            for sql in re.split(r";[ \t]*$", self.script, flags=re.M)
            if sql.strip()
        ]


def _read_script(filename: str) -> str:
    return (files(__package__) / "scripts" / filename).read_text(encoding="utf-8")


QUEUE_TRANSFORM = Transform(_read_script("ride_waits.sql"), QUEUE_LAYOUT)
PARKS_TRANSFORM = Transform(_read_script("parks.sql"), PARKS_LAYOUT)
