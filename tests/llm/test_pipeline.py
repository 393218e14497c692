from collections import Counter

import pytest

import corpus_pipeline
from ridelake.llm.corpus import read_table
from tests.llm.made_up import with_clashing_columns

DROPPED_IDS_BY_STAGE = {
    "language_id": [100, 101, 102, 103],
    "exact_dedup": [200, 201, None],
    "jaccard_join": [301, 302],
    "decontamination": [400],
}


def ids(docs):
    return Counter(row.doc_id for row in docs.select("doc_id").collect())


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, planted_corpus_dir):
    docs = with_clashing_columns(read_table(spark, planted_corpus_dir, "documents"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered = stage(spark, docs, planted_corpus_dir).checkpoint()
        assert filtered.dtypes == docs.dtypes
        assert ids(filtered) + Counter(DROPPED_IDS_BY_STAGE[name]) == ids(docs)
        docs = filtered


def test_pipeline_returns_weighted_mix_of_filtered_documents(spark, planted_corpus_dir):
    mix = corpus_pipeline.run(spark, planted_corpus_dir).collect()
    assert {row.doc_id for row in mix} <= {*range(60), 201, 300, None}
    assert max(Counter((row.doc_id, row.epoch) for row in mix).values()) == 1
    retained_word_count = 62 * 80 + 200
    for source, weight in (("books", 1), ("web", 2), (None, 3)):
        sampled_word_count = sum(
            len(row.text.split()) for row in mix if row.source == source
        )
        assert sampled_word_count == pytest.approx(
            retained_word_count * weight / 6, abs=100
        )


def test_empty_corpus_yields_empty_mix(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, empty_corpus_dir).collect() == []
