import random
from collections import Counter
from dataclasses import replace

import pytest

from ridelake.llm import mixing
from tests.llm.made_up import sorted_rows, documents, table, with_clashing_columns

WEIGHTS_SCHEMA = "source STRING, weight DOUBLE"


def compute_reference_copies(rows, target):
    """Return the copy count per hash, as a sort-based reference for threshold sampling.

    Take full epochs first, then add documents in hash order while that brings the total closer to the target.
    """
    total = sum(row.size for row in rows)
    epochs, budget = divmod(target, total)
    size_by_hash = Counter()
    for row in rows:
        size_by_hash[row.draw] += row.size
    copies = {}
    for sample_hash, size in sorted(size_by_hash.items()):
        copies[sample_hash] = epochs + (budget > 0 and 2 * budget >= size)
        budget -= size
    return copies


def assert_matches_reference(rows):
    for source in {row.source for row in rows}:
        if source_rows := [row for row in rows if row.source == source and row.size]:
            assert {
                row.draw: row.copies for row in source_rows
            } == compute_reference_copies(source_rows, source_rows[0].target)


@pytest.fixture(scope="module")
def planned(spark):
    rng = random.Random(8)
    rows = [(n, "w " * (n % 19 + 1), "aa", "B") for n in range(1900)]
    rows += [(2000 + n, "w\tw\nw w w w", "aa", "a") for n in range(20)]
    rows += [(3000 + n % 150, "w " * 10, "aa", "é") for n in range(240)]
    rows += [
        (rng.choice([None, 4000 + n]), f"{n} " * 10, "aa", None) for n in range(850)
    ]
    rows += [(5000, None, "aa", "😀"), (5001, " ", "aa", "😀")]
    docs = with_clashing_columns(documents(spark, rows))
    doc_stats = mixing.compute_doc_stats(docs)
    return (
        docs,
        doc_stats,
        mixing.plan_mix(
            doc_stats,
            mixing.assign_cyclic_weights(doc_stats, [1, 2, 3]),
            shares=[0.02, 1.0],
        ),
    )


def test_targets_are_capped_at_three_epochs_and_excess_is_redistributed(planned):
    # With a 30,000-word budget, "a" hits the cap immediately and "é" only after the first redistribution.
    # "B" and the null source have weights 1 and 2.
    targets = (
        planned[2].sources.filter("share = 1").select("source", "source_size", "target")
    )
    expected = [
        ("B", 19000, 7500.0),
        ("a", 100, 300.0),
        ("é", 2400, 7200.0),
        ("😀", 0, 0.0),
        (None, 8500, 15000.0),
    ]
    assert sorted_rows(targets) == sorted_rows(expected)


def test_threshold_sampling_matches_reference_and_smaller_mixes_are_subsets(planned):
    _, doc_stats, plan = planned
    small_mix, large_mix = (
        mixing.with_copy_counts(doc_stats, plan, share).collect()
        for share in (0.02, 1.0)
    )
    assert_matches_reference(small_mix)
    assert_matches_reference(large_mix)
    max_copies = {row.draw: row.copies for row in large_mix}
    assert all(row.copies <= max_copies[row.draw] <= 3 for row in small_mix)
    assert sorted_rows(
        mixing.with_copy_counts(doc_stats, replace(plan, fits_broadcast=False))
    ) == sorted_rows(large_mix)


def test_distinguishes_hashes_differing_only_in_low_bits(spark):
    rows = [(n, "s", 10, (1 << 59) + n) for n in range(100)] + [
        (100, "unweighted", 1000, 5)
    ]
    doc_stats = table(
        spark, rows, "doc_id BIGINT, source STRING, size BIGINT, draw BIGINT"
    )
    plan = mixing.plan_mix(
        doc_stats, table(spark, [("s", 1.0)], WEIGHTS_SCHEMA), shares=[0.188]
    )
    assert [
        row.doc_id
        for row in mixing.with_copy_counts(doc_stats, plan, 0.188).collect()
        if row.copies
    ] == list(range(38))


def test_mixed_corpus_repeats_full_rows_per_epoch(planned):
    docs, doc_stats, plan = planned
    mixed = mixing.build_mixed_corpus(docs, plan)
    assert mixed.drop("epoch").dtypes == docs.drop("epoch").dtypes
    copy_counts = mixing.with_copy_counts(doc_stats, plan).collect()
    expected = [
        (row.doc_id, epoch + 1) for row in copy_counts for epoch in range(row.copies)
    ]
    assert sorted_rows(mixed.select("doc_id", "epoch")) == sorted_rows(expected)
