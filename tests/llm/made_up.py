"""Helpers for building small test corpora. All text is synthetic."""

import random

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"

SYLLABLES = {
    "aa": "ka lo mi nu pe ra so ti vu we ya zo ba de fi gu".split(),
    "bb": "schr eit ung ach lich ber tz pf ü ö keit ver en ge st ein".split(),
    "cc": "ста ров ник ли по ше до ман ку зи вел тра".split(),
}

# Intermediate column names used by the operators, plus names that need quoting.
CLASHING_COLUMNS = "row key checksum size draw copies rank score epoch matches findings _salt label votes a.b".split()


def words(rng: random.Random, num_words: int, lang: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    return " ".join(words(rng, num_words, lang))


def documents(spark, rows, num_partitions=3):
    """Build a documents DataFrame from ``(doc_id, text)`` tuples with optional language and source."""
    padded_rows = [(*row, *("aa", "web")[len(row) - 2 :]) for row in rows]
    return table(spark, padded_rows, DOCUMENTS_SCHEMA).repartition(num_partitions)


def table(spark, rows, schema):
    """Create a DataFrame via Arrow so that scanning it does not require Python workers."""
    empty = spark.createDataFrame([], schema).limit(0).toArrow()
    return spark.createDataFrame(
        empty.from_pylist(
            [dict(zip(empty.column_names, row)) for row in rows], empty.schema
        )
    )


def with_clashing_columns(df):
    return df.selectExpr(
        "*", *(f"map('own', '{name}') AS `{name}`" for name in CLASHING_COLUMNS)
    )


def sorted_rows(rows):
    """Return the rows of an iterable or DataFrame as tuples in a deterministic, null-safe order."""
    return sorted(
        map(tuple, rows.collect() if hasattr(rows, "collect") else rows), key=repr
    )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
