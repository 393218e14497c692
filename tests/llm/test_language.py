import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridelake.llm.language import drop_unidentified, train_language_model, with_language
from ridelake.llm.suffix_automaton import (
    WINDOW_BYTES,
    count_phrases,
    build_transition_table,
)
from tests.llm.made_up import (
    SYLLABLES,
    sorted_rows,
    documents,
    get_physical_plan,
    generate_text,
    with_clashing_columns,
)


def brute_force_phrase_count(text, sample):
    count = 0
    for start in range(0, len(text), WINDOW_BYTES):
        remaining = text[start : start + WINDOW_BYTES]
        while remaining:
            length = 1
            while length < len(remaining) and remaining[: length + 1] in sample:
                length += 1
            remaining, count = remaining[length:], count + 1
    return count


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.text("abé", max_size=60),
    st.lists(st.tuples(st.text("abéz", max_size=30), st.integers(0, 40)), max_size=4),
)
def test_automaton_phrase_counts_match_brute_force(sample, text_specs):
    texts = [(text * repeats).encode() for text, repeats in text_specs]
    phrase_counts = count_phrases(texts, [build_transition_table(sample.encode())])
    assert phrase_counts[:, 0].tolist() == [
        brute_force_phrase_count(text, sample.encode()) for text in texts
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(9)
    doc_counts = {"aa": 900, "bb": 40, "cc": 40}
    rows = [
        (n, generate_text(rng, 60, lang), lang)
        for lang, count in doc_counts.items()
        for n in range(count)
    ]
    rows += [
        (1, "ka", "tiny"),
        (2, None, "null"),
        (3, "12 34", "digits"),
        (None, generate_text(rng, 60), None),
    ]
    return train_language_model(with_clashing_columns(documents(spark, rows)))


def test_training_samples_are_size_limited_and_require_letters(model):
    assert model.languages == ["aa", "bb", "cc", "tiny"]
    assert 60_000 < model.sample_bytes[0] <= 256 * 257 + 1
    assert model.tables.value[0].nbytes < 50 * model.sample_bytes[0]


def test_classifies_unseen_texts_regardless_of_training_sample_size(spark, model):
    rng = random.Random(10)
    rows = [
        (n, generate_text(rng, 4 + n, lang).title(), lang)
        for lang in SYLLABLES
        for n in range(60)
    ]
    rows.append(
        (
            0,
            f"{generate_text(rng, 100_000, 'aa')} {generate_text(rng, 250_000, 'cc')}",
            "cc",
        )
    )
    predictions = with_language(documents(spark, rows), model).drop("text").collect()
    assert [row.lang_pred for row in predictions] == [row.lang for row in predictions]
    assert all(0.5 < row.score <= 1 for row in predictions)


def test_drops_undetermined_and_low_scoring_texts(spark, model):
    valid_text = generate_text(random.Random(11), 30)
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 ²!"),
        (4, "́"),
        (5, "これは日本語の文です"),
        (6, valid_text, None),
        (6, valid_text, "cc"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    predictions = with_language(docs, model).select("doc_id", "lang_pred", "score")
    assert sorted_rows(predictions.filter("doc_id < 5")) == [
        (doc_id, "und", 0.0) for doc_id in (1, 2, 3, 4)
    ]
    filtered = drop_unidentified(docs, model)
    assert filtered.dtypes == docs.dtypes
    assert get_physical_plan(filtered).count("over_slices") == 1
    assert sorted_rows(filtered.select("doc_id")) == [(6,), (6,)]


def test_ties_resolve_to_first_language_with_halved_score(spark):
    docs = documents(spark, [(1, "same words", "y"), (2, "same words", "x")])
    predictions = with_language(docs, train_language_model(docs)).collect()
    assert all(row.lang_pred == "x" and 0.4 < row.score <= 0.5 for row in predictions)
    with pytest.raises(ValueError, match="max_model_bytes"):
        train_language_model(docs, max_model_bytes=10)


def test_keeps_ambiguous_texts_and_drops_unknown_languages(spark):
    rows = [
        (1, "same words", "y"),
        (2, "same words", "x"),
        (3, "Words.", None),
        (4, "これは日本語の文です", None),
    ]
    docs = documents(spark, rows)
    assert sorted_rows(
        drop_unidentified(docs, train_language_model(docs)).select("doc_id")
    ) == [(1,), (2,), (3,)]


def test_unlabelled_corpus_drops_only_texts_without_letters(spark):
    docs = documents(spark, [(1, "words", None), (2, "123", None)])
    empty_model = train_language_model(docs)
    assert sorted_rows(with_language(docs, empty_model).select("lang_pred")) == [
        ("und",),
        ("und",),
    ]
    assert sorted_rows(drop_unidentified(docs, empty_model).select("doc_id")) == [(1,)]
