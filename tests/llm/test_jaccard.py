import random
import re
from fractions import Fraction
from itertools import pairwise, permutations

import numpy as np
import pytest

from ridelake.llm.incidence import count_overlaps
from ridelake.llm.jaccard import JaccardJoin
from tests.llm.made_up import (
    sorted_rows,
    documents,
    generate_text,
    with_clashing_columns,
    words,
)


def shingles(text, size):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, min(len(tokens), 1)))
    }


def brute_force_clusters(rows, threshold, shingle_size):
    sets = [shingles(text, shingle_size) for _, text in rows]
    ratio = Fraction(str(threshold))
    adjacency = [
        [
            j
            for j, b in enumerate(sets)
            if i != j
            and (overlap := len(a & b))
            and overlap >= ratio * (len(a) + len(b) - overlap)
        ]
        for i, a in enumerate(sets)
    ]
    for i, (doc_id, _) in enumerate(rows):
        visited, frontier = {i}, {i}
        while frontier := {j for k in frontier for j in adjacency[k]} - visited:
            visited |= frontier
        member_ids = [rows[j][0] for j in visited if rows[j][0] is not None]
        yield doc_id, len(sets[i]), min(member_ids, default=None), len(adjacency[i])


def corpus():
    rng = random.Random(3)
    texts = [
        None,
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "É",
        "é",
        "a b c d",
        "a\x0bb\x0cc\rd",
        "a b c d",
        "x " * 9,
    ]
    # Boundary cases: a similarity of 8/10 exactly meets the default threshold, while 7/9 falls below it.
    for word_count in (14, 13):
        base = words(rng, word_count)
        texts += [" ".join(base), " ".join(base[:-2])]
    chain_words = words(rng, 200)
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 120, 4)]
    for word_count, copies in ((120, 70), (40, 6), (3000, 3)):
        base = words(rng, word_count)
        for _ in range(copies):
            substitutions = dict.fromkeys(
                rng.sample(range(word_count), rng.randint(0, 3)), rng.choice(["p", "q"])
            )
            texts.append(
                " ".join(
                    substitutions.get(position, word)
                    for position, word in enumerate(base)
                )
            )
    # Templated documents match their base template but not each other. The second template is left out of the corpus,
    # so its documents have no matches.
    template = generate_text(rng, 44)
    omitted_template = generate_text(rng, 44)
    texts += [
        template,
        *(
            f"{prefix} {generate_text(rng, 8)}"
            for prefix in (template, omitted_template)
            for _ in range(12)
        ),
    ]
    passage = generate_text(rng, 60)
    texts += [f"{generate_text(rng, rng.randint(1, 80))} {passage}" for _ in range(80)]
    texts += [generate_text(rng, 30)] * 50
    rng.shuffle(texts)
    null_id_text = generate_text(rng, 20)
    return [
        *enumerate(texts, -5),
        (7, texts[12]),
        (8, generate_text(rng, 9)),
        (None, template),
        *[(None, null_id_text)] * 2,
    ]


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(),
        JaccardJoin(threshold=0.55, shingle_words=3, block_bytes=8000, tile_rows=16),
    ],
    ids=repr,
)
def test_components_and_link_counts_match_brute_force(spark, join):
    rows = corpus()
    actual = join.components(with_clashing_columns(documents(spark, rows))).collect()
    assert sorted_rows(row[:4] for row in actual) == sorted_rows(
        brute_force_clusters(rows, join.threshold, join.shingle_words)
    )
    assert all(row.doc_id == row.component_id for row in actual if row.kept)
    assert {row.component_id for row in actual} == {
        row.doc_id for row in actual if row.kept
    }


def test_components_without_link_counts_include_matches_across_distant_blocks(spark):
    # Each text combines two passages from a small pool, so all shingles are frequent and a candidate group contains
    # many disjoint near-duplicate pairs.
    rng = random.Random(6)
    passages = [generate_text(rng, 60) for _ in range(14)]
    texts = [f"{first} {second}" for first, second in permutations(passages, 2)]
    rows = [*corpus(), *enumerate(texts, 1000)]
    actual = JaccardJoin(tile_rows=4).components(
        documents(spark, rows), count_links=False
    )
    assert actual.columns == [
        "doc_id",
        "n_shingles",
        "component_id",
        "kept",
        "checksum",
    ]
    assert sorted_rows(row[:3] for row in actual.collect()) == sorted_rows(
        row[:3] for row in brute_force_clusters(rows, 0.8, 5)
    )


def test_tile_count_scales_linearly_with_near_duplicates(spark):
    tile_count = spark.sparkContext.accumulator(0)

    class CountingJoin(JaccardJoin):
        def _link(self, tile):
            tile_count.add(1)
            return JaccardJoin._link(self, tile)

    # Each near-duplicate shares a phrase with the next, so no two collapse into the same equivalence class.
    rng = random.Random(7)
    base = generate_text(rng, 200)
    phrases = [generate_text(rng, 5) for _ in range(801)]
    rows = [
        (n, f"{base} {first} {second}")
        for n, (first, second) in enumerate(pairwise(phrases))
    ]
    deduplicated = CountingJoin(tile_rows=8).drop_near_copies(documents(spark, rows))
    assert sorted_rows(deduplicated.select("doc_id")) == [(0,)]
    # An all-pairs comparison of the 100 blocks would take 5,050 tiles.
    assert 0 < tile_count.value < 2 * len(rows)


def test_deduplication_keeps_smallest_id_and_compares_full_text(spark):
    rng = random.Random(4)
    prefix = generate_text(rng, 150_000)
    suffix = generate_text(rng, 50_000)
    other_suffix = generate_text(rng, 50_000)
    rows = [
        (5, f"{prefix} {suffix}"),
        (3, f"{prefix} {suffix} more"),
        (4, f"{prefix} {other_suffix}"),
    ]
    rows += [(6, None), (7, "a"), (7, "a")]
    docs = with_clashing_columns(documents(spark, rows))
    deduplicated = JaccardJoin().drop_near_copies(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert sorted_rows(deduplicated.select("doc_id")) == [(3,), (4,), (6,), (7,)]


def test_sparse_product_counts_overlaps_across_panels():
    rng = np.random.default_rng(5)
    rows = [
        rng.choice(5000, size, replace=False) for size in (0, 1, 40, 900, 3000, 3000)
    ]
    assert count_overlaps(rows).tolist() == [
        [len(np.intersect1d(a, b)) for b in rows] for a in rows
    ]
