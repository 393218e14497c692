import random
import re

import numpy as np
import pyarrow as pa
import pytest

from ridelake.llm import decontamination, qgram_filter
from ridelake.llm.decontamination import ContaminationDetector
from ridelake.llm.qgram_filter import PassageIndex
from ridelake.session import default_setting
from ridelake.sources.workspace import checkpoint
from tests.llm.made_up import (
    sorted_rows,
    documents,
    generate_text,
    table,
    with_clashing_columns,
)

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def normalize_text(text):
    return "".join(f"{word} " for word in re.findall(r"[^\W_]+", text.lower()))


def min_edit_distance(pattern, text):
    """Return the minimum edit distance to any substring using Sellers's algorithm, without filtering or banding."""
    code_points = np.array([ord(char) for char in text])
    offsets = np.arange(len(text) + 1)
    dp_row = np.zeros(len(text) + 1, int)
    for prefix_length, char in enumerate(pattern, 1):
        dp_row = np.r_[
            prefix_length,
            np.minimum(dp_row[:-1] + (code_points != ord(char)), dp_row[1:] + 1),
        ]
        dp_row = np.minimum.accumulate(dp_row - offsets) + offsets
    return dp_row.min()


def add_typos(rng, text, num_edits, edit_types):
    """Inject synthetic typos of the given types at random positions."""
    characters = list(text)
    for index in sorted(rng.sample(range(len(text)), num_edits), reverse=True):
        characters[index] = {"swap": "q", "drop": "", "add": "q" + characters[index]}[
            rng.choice(edit_types)
        ]
    return "".join(characters)


@pytest.mark.parametrize("hits_at_once", [1 << 18, 50])
def test_qgram_filter_matches_full_alignment(monkeypatch, hits_at_once):
    monkeypatch.setattr(qgram_filter, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(6)
    passages = [generate_text(rng, 40)[:length] for length in (80, 80, 80, 55, 31)] + [
        "ab" * 40
    ]
    texts = ["", "ab" * 3000, passages[0][:40], passages[0][40:]]
    for _ in range(250):
        edit_types = rng.choice([["swap"], ["drop"], ["add"], ["swap", "drop", "add"]])
        quote = add_typos(rng, rng.choice(passages), rng.randint(0, 11), edit_types)
        texts.append(
            generate_text(rng, rng.choice([0, 9]))
            + quote
            + generate_text(rng, rng.choice([0, 9]))
        )

    matches = PassageIndex(passages, q=8, error_rate=0.1).search(pa.array(texts))
    expected = [
        (row_index, passage_id, edits)
        for row_index, text in enumerate(texts)
        for passage_id, passage in enumerate(passages)
        if (edits := min_edit_distance(passage, normalize_text(text)))
        <= min(len(passage) // 10, len(passage) // 8 - 1)
    ]
    assert 100 < len(expected) < 220
    assert list(zip(matches["row"], matches["passage"], matches["edits"])) == expected


@pytest.mark.parametrize("at_once", [1 << 12, 50])
def test_search_matches_full_alignment_for_all_passages_of_long_items(
    monkeypatch, at_once
):
    monkeypatch.setattr(qgram_filter, "_HITS_AT_ONCE", at_once)
    monkeypatch.setattr(qgram_filter, "_ALIGNMENTS_AT_ONCE", at_once)
    rng = random.Random(31)
    items = [generate_text(rng, 60)[:length] for length in (170, 40, 125)] + [
        "abc" * 32
    ]
    passages = [
        item[start : start + 80]
        for item in items
        for start in range(max(len(item) - 79, 1))
    ]
    texts = []
    for item in items * 12:
        excerpt = item[rng.randint(0, max(len(item) - 80, 0)) :][: rng.randint(75, 130)]
        edit_types = rng.choice([["swap"], ["drop"], ["add"], ["swap", "drop", "add"]])
        quote = add_typos(rng, excerpt, rng.randint(0, 11), edit_types)
        texts.append(
            generate_text(rng, rng.choice([0, 9]))
            + quote
            + generate_text(rng, rng.choice([0, 9]))
        )

    matches = PassageIndex(items, q=8, error_rate=0.1).search(pa.array(texts))
    expected = [
        (row_index, passage_id, edits)
        for row_index, text in enumerate(texts)
        for passage_id, passage in enumerate(passages)
        if (edits := min_edit_distance(passage, normalize_text(text)))
        <= len(passage) // 10
    ]
    assert len(expected) > 300
    assert list(zip(matches["row"], matches["passage"], matches["edits"])) == expected


def test_detects_minimum_length_quote_at_every_offset(spark):
    item = generate_text(random.Random(32), 60).replace(" ", "")
    # An 80-character passage still matches with 8 characters missing, but not with 9.
    quotes = [(start, item[start : start + 72]) for start in range(len(item) - 71)]
    too_short = [(-1 - start, quote[:-1]) for start, quote in quotes]
    docs = documents(spark, quotes + too_short)
    items = table(spark, [(1, item)], ITEMS_SCHEMA)
    assert sorted_rows(
        ContaminationDetector().drop_contaminated(docs, items).select("doc_id", "text")
    ) == sorted_rows(too_short)


def test_short_items_require_exact_whole_word_match(spark):
    items = table(
        spark,
        [(1, "Ka lo?"), (2, "ö"), (3, "?!"), (4, "ka lo mi"), (5, "KA LO")],
        ITEMS_SCHEMA,
    )
    texts = [
        "ka lo",
        "😀 KA,  lo mi ka lo",
        "ka lomi",
        "peka lo",
        "ka lu",
        "pe ka",
        "lo pe",
        "",
        None,
        "öö Ö",
    ]
    report = ContaminationDetector().report(
        documents(spark, list(enumerate(texts)), 1), items
    )
    quotes = report.selectExpr("doc_id", "inline(quotes)").select(
        "doc_id", "item_id", "start", "end"
    )
    assert sorted_rows(quotes) == [
        (0, 1, 0, 5),
        (1, 1, 2, 9),
        (1, 4, 2, 12),
        (9, 2, 3, 4),
    ]


@pytest.fixture(scope="module")
def quoting(spark):
    rng = random.Random(7)
    item = generate_text(rng, 50)
    short_item = generate_text(rng, 12)[:45].strip()
    items = [
        (1, item),
        (2, short_item),
        (3, None),
        (4, ""),
        (5, "ka lo"),
        (9, item),
        (1, item),
    ]
    rows = [
        (10, f"Ünï 😀 — {item}. {generate_text(rng, 30)}"),
        (11, "!! ".join(item.upper().split())),
        (12, f"{generate_text(rng, 400_000)} {item[70:200]}"),
        (13, f"{short_item}\n{add_typos(rng, item, 12, ['swap', 'drop', 'add'])}"),
        (13, generate_text(rng, 60)),
        *[(None, item)] * 2,
        (20, f"{generate_text(rng, 30)} {item[:50]} {generate_text(rng, 30)}"),
        (21, None),
        (22, ""),
        *[(23, "ka lo")] * 2,
        *[(24, "ka lomi")] * 2,
    ]
    return (
        with_clashing_columns(documents(spark, rows)),
        table(spark, items, ITEMS_SCHEMA),
        item,
    )


@pytest.mark.parametrize("block_passages", [30_000, 3])
def test_reports_full_partial_and_fuzzy_matches(quoting, block_passages):
    docs, items, item = quoting
    report = (
        ContaminationDetector(block_passages=block_passages)
        .report(docs, items)
        .collect()
    )
    matches = [
        (row.doc_id, [quote.item_id for quote in row.quotes])
        for row in report
        if row.contaminated
    ]
    assert sorted_rows(matches) == sorted_rows(
        [
            (10, [1]),
            (11, [1]),
            (12, [1, 5]),
            (13, [1, 2]),
            *[(None, [1]), (23, [5])] * 2,
        ]
    )
    assert sorted(row.doc_id for row in report if row.quotes == []) == [
        13,
        20,
        21,
        22,
        24,
        24,
    ]
    (quote,) = next(row.quotes for row in report if row.doc_id == 10)
    assert (quote.edits, quote.start, quote.end) == (0, 8, 8 + len(item))


def test_drop_contaminated_preserves_schema_and_clean_rows(quoting):
    docs, items, _ = quoting
    clean_docs = ContaminationDetector().drop_contaminated(docs, items)
    assert clean_docs.dtypes == docs.dtypes
    assert sorted_rows(clean_docs.select("doc_id")) == [
        (13,),
        (20,),
        (21,),
        (22,),
        (24,),
        (24,),
    ]
    assert (
        ContaminationDetector().drop_contaminated(docs, items.limit(0)).count()
        == docs.count()
    )


@pytest.mark.parametrize(("limit", "shuffled"), [(6, False), (5, True)])
def test_shuffles_documents_only_above_broadcast_limit(
    spark, quoting, monkeypatch, capsys, limit, shuffled
):
    monkeypatch.setattr(decontamination, "_BROADCAST_IDENTITIES", limit)
    docs, items, _ = quoting
    with default_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        clean_docs = ContaminationDetector().drop_contaminated(checkpoint(docs), items)
        clean_docs.explain()
        assert ("Exchange hashpartitioning" in capsys.readouterr().out) == shuffled
        assert sorted_rows(clean_docs.select("doc_id")) == [
            (13,),
            (20,),
            (21,),
            (22,),
            (24,),
            (24,),
        ]


def test_rejects_error_rate_too_high_for_qgram_lemma():
    with pytest.raises(ValueError):
        ContaminationDetector(error_rate=0.2, q=8)
