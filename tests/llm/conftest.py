"""Fixtures that write corpus tables to temporary directories."""

import random

import pytest

from ridelake.llm.corpus import SCHEMAS
from ridelake.sources.datasets import dataset_path
from tests.llm.made_up import generate_text, table


def write_corpus(spark, data_dir, **rows_by_table):
    for name, schema in SCHEMAS.items():
        table(spark, rows_by_table.get(name, []), schema).write.parquet(
            dataset_path(data_dir, name)
        )
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_corpus_dir(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(scope="session")
def planted_corpus_dir(spark, tmp_path_factory):
    """Write clean documents (IDs 0 to 59) plus test cases whose ID's hundreds digit identifies the targeted stage."""
    rng = random.Random(23)
    clean = [
        (n, generate_text(rng, 80, lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 30)
    ]
    exact_dup = generate_text(rng, 80)
    near_dup = generate_text(rng, 200)
    benchmark_text = generate_text(rng, 40)
    injected = [
        (100, None, "aa"),
        (101, "", None),
        (102, "12 34 !", "bb"),
        (103, "これは日本語の文です", None),
    ]
    injected += [
        (200, exact_dup, "aa"),
        (201, exact_dup, None),
        (201, exact_dup, None),
        (None, exact_dup, "aa"),
    ]
    injected += [
        (300, near_dup, "aa"),
        (301, near_dup.upper(), "aa"),
        (302, f"{near_dup} ka lo", "aa"),
    ]
    injected += [
        (
            400,
            f"{generate_text(rng, 60)} {benchmark_text}. {generate_text(rng, 60)}",
            "aa",
        ),
        (None, generate_text(rng, 80), "aa"),
    ]
    rows = [
        (*row, ["web", "books", None][n % 3], len(row[1] or ""))
        for n, row in enumerate(clean + injected)
    ]
    data_dir = tmp_path_factory.mktemp("planted_corpus")
    return write_corpus(
        spark, data_dir, documents=rows, benchmark=[(1, benchmark_text), (2, None)]
    )
