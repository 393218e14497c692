"""Quoting and binding helpers for building SQL expression strings."""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame


def literal(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def identifier(*parts: str) -> str:
    """Build a qualified SQL identifier, quoting and escaping each part to prevent injection."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def bind(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def run_query(df: DataFrame, build_query: Callable[[str], str]) -> DataFrame:
    """Run the SQL returned by ``build_query(view_name)`` against a temporary view of ``df``."""
    view_name = f"rows_{uuid4().hex}"
    df.createTempView(view_name)
    try:
        return df.sparkSession.sql(build_query(view_name))
    finally:
        df.sparkSession.catalog.dropTempView(view_name)
