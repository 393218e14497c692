"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes the session, the previous stage's output, and the data directory. Its result is checkpointed as
Parquet in shared storage and read back, so losing an executor recomputes at most part of one stage. All stages except
the last only filter rows and pass every column through unchanged. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.llm import mixing
from ridelake.llm.corpus import read_table
from ridelake.llm.decontamination import ContaminationDetector
from ridelake.llm.exact_dedup import drop_exact_duplicates
from ridelake.llm.jaccard import JaccardJoin
from ridelake.llm.jobs import SOURCE_WEIGHTS
from ridelake.llm.language import drop_unidentified, train_language_model
from ridelake.sources.workspace import new_workspace


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the ``lang`` labels in ``docs``.

    Rows are classified by text alone, so a null or incorrect ``lang`` does not cause a row to be dropped.
    """
    return drop_unidentified(docs, train_language_model(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the largest id. Null text is treated as empty, and null ids rank last."""
    return drop_exact_duplicates(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each connected component of near-duplicates. Texts without words are never grouped."""
    return JaccardJoin().drop_near_copies(docs)


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by the benchmark in ``sf_dir``. Null and empty texts never match."""
    return ContaminationDetector().drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target weight; ``epoch`` numbers the repeats."""
    doc_stats = mixing.compute_doc_stats(docs)
    return mixing.build_mixed_corpus(
        docs,
        mixing.plan_mix(
            doc_stats, mixing.assign_cyclic_weights(doc_stats, SOURCE_WEIGHTS)
        ),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_benchmark_quotes),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the training mix."""
    workspace_dir = new_workspace(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_df.write.parquet(f"{workspace_dir}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{workspace_dir}/{name}")
    return docs
