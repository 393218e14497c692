"""Jobs that run each operator on the tables in a data directory, using production parameters."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, array_sort, col, length, size

from ridelake.llm import mixing
from ridelake.llm.corpus import held_out, read_table
from ridelake.llm.decontamination import ContaminationDetector
from ridelake.llm.exact_dedup import find_duplicate_groups
from ridelake.llm.html_text import with_main_text
from ridelake.llm.jaccard import JaccardJoin
from ridelake.llm.language import train_language_model, with_language
from ridelake.llm.licenses import with_licenses
from ridelake.llm.page_archive import build_page_chunks, build_page_index
from ridelake.llm.pseudonyms import pseudonymise
from ridelake.llm.toxicity import train_toxicity_model, with_toxicity
from ridelake.llm.warc import read_archives, write_archives
from ridelake.sources.workspace import new_workspace

log = logging.getLogger(__name__)

SOURCE_WEIGHTS = (1, 2, 3)
TOXICITY_THRESHOLD = 0.3
SECRET_CONFIG_KEY = "spark.ridelake.pseudonyms.secret"

_DEMO_SECRET = "for trial runs only"


def benchmark_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination for each document, including the match locations."""
    return ContaminationDetector().report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its exact-duplicate group, marking the one with the largest id to keep."""
    return find_duplicate_groups(
        read_table(spark, data_dir, "documents"), keep="largest"
    ).drop("checksum")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out the labels of a quarter of the documents for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = held_out(folds=4, fold=2)
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return with_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampled word count per document for a corpus-sized mix, cycling source weights through 1, 2 and 3."""
    doc_stats = mixing.compute_doc_stats(read_table(spark, data_dir, "documents"))
    plan = mixing.plan_mix(
        doc_stats, mixing.assign_cyclic_weights(doc_stats, SOURCE_WEIGHTS)
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mixing.with_copy_counts(doc_stats, plan).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with pseudonyms, keyed by the session's ``SECRET_CONFIG_KEY`` value."""
    secret = spark.conf.get(SECRET_CONFIG_KEY, None)
    if not secret:
        log.warning(
            "%s is not set: anyone can undo these pseudonyms", SECRET_CONFIG_KEY
        )
    pseudonymised_df = pseudonymise(
        read_table(spark, data_dir, "documents"), secret or _DEMO_SECRET
    )
    return pseudonymised_df.select(
        "doc_id", "text", size("findings").alias("n_findings"), "findings"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate link count and component (Jaccard >= 0.8 on five-word shingles)."""
    return (
        JaccardJoin()
        .components(read_table(spark, data_dir, "documents"))
        .drop("checksum")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives in the shared workspace, read them back, and return the page index."""
    archive_dir = new_workspace(spark, "archives")
    write_archives(build_page_chunks(read_table(spark, data_dir, "pages")), archive_dir)
    return build_page_index(read_archives(spark, archive_dir)).drop("url", "fault")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in each document, with the coverage and span of each match."""
    licenses = array_sort(array_distinct(col("matches.license"))).alias("licenses")
    return with_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id", licenses, "matches"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted_df = with_main_text(read_table(spark, data_dir, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a third of the documents out of training for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = held_out(folds=3, fold=1)
    predictions = with_language(docs, train_language_model(docs.filter(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )
