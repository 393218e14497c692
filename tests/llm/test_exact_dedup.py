import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from ridelake.llm import exact_dedup
from ridelake.llm.exact_dedup import (
    find_duplicate_groups,
    drop_exact_duplicates,
    tree_merge,
)
from tests.llm.made_up import sorted_rows, documents, table, with_clashing_columns

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, "Case"),
    (4, "case"),
    (5, "case "),
    (6, "twice"),
    (6, "twice"),
    (None, "twice"),
    (None, "no id"),
    (None, "no id"),
    (-(2**63), "extremes"),
    (2**63 - 1, "extremes"),
    (7, "long " * 300_000),
    (8, "long " * 300_000),
    (8, "long " * 300_000 + "!"),
]


def brute_force_dedup(rows, select_id):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = select_id(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        for index, doc_id in enumerate(ids):
            yield doc_id, keep_id, len(ids), index == ids.index(
                keep_id
            ), hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    ("keep", "partitions", "levels_per_round"),
    [("smallest", 11, 1), ("largest", 20, 3), ("largest", 1, 3)],
)
def test_duplicate_groups_match_brute_force_for_any_merge_tree(
    spark, keep, partitions, levels_per_round
):
    rng = random.Random(1)
    rows = EDGE_CASE_ROWS + [
        (100 + n, "hot" if n % 3 == 0 else f"text {rng.randrange(400)}")
        for n in range(900)
    ]
    actual = find_duplicate_groups(
        documents(spark, rows, partitions), keep, levels_per_round
    ).drop("checksum")
    assert sorted_rows(actual) == sorted_rows(
        brute_force_dedup(rows, min if keep == "smallest" else max)
    )


def test_digest_collisions_are_not_merged_when_length_or_checksum_differs(spark):
    digest = b"d" * 32
    zero = bytes(8)
    one = bytes(7) + b"\1"
    keys = [
        digest + zero + zero,
        digest + zero + zero,
        digest + one + zero,
        digest + zero + one,
    ]
    digests = table(
        spark,
        [(key, n, n) for n, key in enumerate(keys)],
        "key BINARY, doc_id BIGINT, row BIGINT",
    )
    assert sorted_rows(
        tree_merge(digests.repartition(4), "smallest", 1).drop("key")
    ) == [(0, 0, 2)]


def test_sorted_run_is_split_evenly_across_target_partitions():
    entries = np.frombuffer(
        random.Random(2).randbytes(4000 * exact_dedup._ENTRY_DTYPE.itemsize),
        exact_dedup._ENTRY_DTYPE,
    )
    splits = exact_dedup._partition_run(
        exact_dedup._merge_runs(entries), partition=0b10110, levels=5, levels_left=3
    ).to_pydict()
    assert splits["partition"] == [0b00110, 0b01110, 0b10110, 0b11110]
    assert all(
        900 < len(run) / exact_dedup._ENTRY_DTYPE.itemsize < 1100
        for run in splits["run"]
    )


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    deduplicated = drop_exact_duplicates(docs, "largest")
    assert deduplicated.dtypes == docs.dtypes
    assert sorted_rows(deduplicated.select("doc_id")) == sorted_rows(
        row[:1] for row in brute_force_dedup(EDGE_CASE_ROWS, max) if row[3]
    )


def test_rejects_unknown_keep_strategy(spark):
    with pytest.raises(ValueError):
        find_duplicate_groups(documents(spark, []), keep="first")
