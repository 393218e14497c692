"""Run each job on the sample data and check its output against an independently computed reference."""

import html
import re
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from ridelake.llm import duckdb_sql, jobs
from ridelake.llm.__main__ import main
from ridelake.llm.corpus import SCHEMAS
from tests.support import assert_same_rows, run_sql

JOBS = [
    jobs.toxicity_scores,
    jobs.near_copies,
    jobs.source_mix,
    jobs.benchmark_quotes,
    jobs.exact_copies,
    jobs.pseudonymised_texts,
    jobs.archived_pages,
    jobs.license_findings,
    jobs.page_texts,
    jobs.document_languages,
]


@pytest.fixture(scope="module")
def result(spark, sample_dir, empty_corpus_dir):
    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = {
            (job, data_dir): pool.submit(
                lambda job, data_dir: job(spark, data_dir).toArrow(), job, data_dir
            )
            for data_dir in (sample_dir, empty_corpus_dir)
            for job in JOBS
        }
    return lambda job, data_dir=sample_dir: futures[job, data_dir].result()


@pytest.fixture(scope="module")
def given(sample_dir):
    """Return the rows of each input table, keyed by the table's first column."""

    def read_rows_by_key(table_name):
        rows = run_sql(f"FROM {table_name}", sample_dir, SCHEMAS)
        return dict(zip(rows[0].to_pylist(), rows.to_pylist()))

    return {table_name: read_rows_by_key(table_name) for table_name in SCHEMAS}


@pytest.mark.parametrize("job", JOBS)
def test_job_returns_one_row_per_input_row(result, given, empty_corpus_dir, job):
    rows = result(job)
    assert sorted(rows[0].to_pylist()) == sorted(
        given["pages" if rows.column_names[0] == "page_id" else "documents"]
    )
    assert result(job, empty_corpus_dir).num_rows == 0
    assert result(job, empty_corpus_dir).column_names == rows.column_names


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(jobs.exact_copies, duckdb_sql.DUPLICATE_GROUPS, id="exact_copies"),
        pytest.param(
            jobs.near_copies, duckdb_sql.SIMILARITY_COMPONENTS, id="near_copies"
        ),
        pytest.param(
            jobs.archived_pages, duckdb_sql.ARCHIVE_INDEX, id="archived_pages"
        ),
    ],
)
def test_job_matches_duckdb_reference(result, sample_dir, job, statement):
    assert_same_rows(result(job), run_sql(statement, sample_dir, SCHEMAS))


def test_benchmark_matches_include_full_quotes_and_require_text_overlap(result, given):
    def normalise_text(row):
        return " ".join(re.findall(r"\w+", row["text"].lower()))

    items = {
        item_id: normalise_text(item) for item_id, item in given["benchmark"].items()
    }
    rows = result(jobs.benchmark_quotes).to_pylist()
    assert any(row["contaminated"] for row in rows)
    for row in rows:
        text, matched_ids = normalise_text(given["documents"][row["doc_id"]]), {
            quote["item_id"] for quote in row["quotes"]
        }
        assert {
            item_id for item_id, item in items.items() if item in text
        } <= matched_ids
        assert all(
            any(chunk in text for chunk in re.findall(".{25}", items[item_id]))
            for item_id in matched_ids
        )


def test_toxicity_f1_on_held_out_split(result, given):
    rows = result(jobs.toxicity_scores).to_pylist()
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2) for row in rows
    )
    labels = given["labels"]
    eval_rows = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
    confusion = Counter(
        (row["predicted"], labels[row["doc_id"]]["toxic"]) for row in eval_rows
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[1, 0] + confusion[0, 1])
        >= 0.75
    )


def test_language_accuracy_on_held_out_split(result, given):
    rows = result(jobs.document_languages).to_pylist()
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1) for row in rows
    )
    is_correct = [
        row["lang_pred"] == given["documents"][row["doc_id"]]["lang"]
        for row in rows
        if row["held_out"]
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_each_source_is_within_half_a_document_of_its_target(result, given):
    rows = result(jobs.source_mix).to_pylist()
    assert all(
        row["size"] == len(given["documents"][row["doc_id"]]["text"].encode().split())
        for row in rows
    )
    targets = {row["source"]: row["target"] for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row["size"] for row in rows))
    for source, target in targets.items():
        source_rows = [row for row in rows if row["source"] == source]
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )


def test_pii_is_replaced_and_texts_without_pii_are_unchanged(result, given):
    pii_pattern = re.compile(
        r"\S+@\S+|\d{16}|\d{3}-\d{4}|(?:\d+\.){3}\d+|[0-9a-fA-F]{40}"
    )
    rows = result(jobs.pseudonymised_texts).to_pylist()
    assert any(row["n_findings"] for row in rows)
    for row in rows:
        original = given["documents"][row["doc_id"]]["text"]
        pii_values = pii_pattern.findall(original)
        assert not any(value in row["text"] for value in pii_values)
        assert pii_values or row["text"] == original


def test_detects_licenses_only_in_documents_that_mention_them(result, given):
    for row in result(jobs.license_findings).to_pylist():
        text = given["documents"][row["doc_id"]]["text"]
        assert ("MIT" in row["licenses"]) == bool(
            re.search(r"(?i)\bmit\W+license", text)
        )
        assert bool(row["licenses"]) == bool(
            re.search(r"(?i)license|rights\W+reserved", text)
        )


def test_page_texts_match_article_blocks(result, given):
    for row in result(jobs.page_texts).to_pylist():
        article = re.search(
            "(?s)<article>(.*)</article>", given["pages"][row["page_id"]]["html"]
        )[1]
        blocks = (
            html.unescape(re.sub("<.*?>", "", block)).split()
            for block in re.split("<p>", article)
        )
        assert row["text"] == "\n\n".join(" ".join(words) for words in blocks if words)
        assert row["n_chars"] == len(row["text"])


def test_cli_writes_full_job_output(spark, result, sample_dir, tmp_path):
    main(["page_texts", sample_dir, "--output", str(tmp_path / "texts")])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "texts")).toArrow(), result(jobs.page_texts)
    )
