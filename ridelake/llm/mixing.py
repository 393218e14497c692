"""Mix sources to target weights using hash-based sampling, with thresholds computed from histograms.

If a source's target is 2.4 times its size, every document is included twice, and those whose hash is below a threshold
are included a third time. The threshold is found by summing word counts per source and hash bucket, then repeatedly
subdividing only the bucket that exhausts the budget until it contains a single hash. Documents are then filtered
against the threshold and are never sorted.

All budgets use the same hashes, so the mixes are nested: a smaller mix is a subset of every larger one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from ridelake.llm.corpus import SAMPLE_HASH_BITS, draw, text_or_empty
from ridelake.operators.keyed import null_safe_join, salted_join
from ridelake.sources.workspace import checkpoint

WORD = r"[^\x20\x09-\x0D]+"

_BUCKET_BITS = 12
_BROADCAST_BYTES = 1 << 25
_PLAN_ROW_BYTES = 64


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan with one row per ``source`` and ``share``.

    Each row holds the ``source_size``, ``target``, number of full ``epochs`` and hash ``threshold``.
    """

    sources: DataFrame
    fits_broadcast: bool


def compute_doc_stats(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Compute the planning inputs in one pass over the texts: ``doc_id``, ``source``, ``size`` and ``draw``.

    ``size`` is the word count (0 for null text) and ``draw`` is the sampling hash.
    """
    word_count = regexp_count(text_or_empty(), lit(WORD)).cast("bigint")
    return checkpoint(
        docs.select(
            "doc_id", "source", word_count.alias("size"), draw(seed).alias("draw")
        )
    )


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    sorted_sources = docs.select("source").distinct().orderBy(asc_nulls_last("source"))
    indexed = checkpoint(
        sorted_sources.withColumns(
            {"part": spark_partition_id(), "id": monotonically_increasing_id()}
        )
    )
    partition_stats = indexed.groupBy("part").agg(
        F.min("id").alias("first"), count("*").alias("sources")
    )
    # This global window only processes one row per partition, regardless of the number of sources.
    partition_stats = partition_stats.withColumn(
        "before", F.sum("sources").over(Window.orderBy("part")) - col("sources")
    )
    weight_idx = (col("before") + col("id") - col("first")) % len(weights)
    weight = lit([float(weight) for weight in weights])[weight_idx.cast("int")]
    return indexed.join(partition_stats, "part").select(
        "source", weight.alias("weight")
    )


def plan_mix(
    doc_stats: DataFrame,
    weights: DataFrame,
    shares: Sequence[float] = (1.0,),
    max_epochs: int = 3,
) -> MixPlan:
    """Plan a mix for each budget in ``shares``, given as fractions of the total word count.

    ``doc_stats`` comes from ``compute_doc_stats``. Each budget is allocated in proportion to the ``weight`` of each
    ``source`` in ``weights``. Targets are capped at ``max_epochs`` times the source size, and the excess is
    redistributed to the other sources by weight. Documents are never split, so a source deviates from its target by at
    most half the size of the document at the threshold.

    Null is treated as a regular source. Sources with no words or no positive weight get no allocation. If a source has
    multiple weights, the maximum is used. Duplicate rows are all counted and are included or excluded together. Empty
    input produces an empty plan.
    """
    source_sizes = doc_stats.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = null_safe_join(
        source_sizes,
        weights.groupBy("source").agg(F.max("weight").alias("weight")),
        ["source"],
        "left",
    )
    limits = {
        "weight": greatest("weight", lit(0.0)),
        "limit": col("source_size") * float(max_epochs),
    }
    sources = checkpoint(weighted.withColumns(limits))
    row_bytes = octet_length(text_or_empty("source")) + _PLAN_ROW_BYTES
    total_words, plan_bytes = (
        total or 0
        for total in sources.agg(F.sum("source_size"), F.sum(row_bytes)).first()
    )
    fits_broadcast = plan_bytes * len(shares) <= _BROADCAST_BYTES

    budgets = [
        struct(
            lit(float(share)).alias("share"),
            least(
                "limit",
                col("weight") * _solve_words_per_weight(sources, share * total_words),
            ).alias("target"),
        )
        for share in sorted(set(shares))
    ]
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    targets = sources.select(
        "source", "source_size", inline(array(*budgets))
    ).withColumn("epochs", epochs)
    plan_df = null_safe_join(
        targets,
        _compute_sampling_thresholds(doc_stats, targets, fits_broadcast),
        ["source", "share"],
        "left",
    )
    return MixPlan(checkpoint(plan_df.fillna(0, ["threshold"])), fits_broadcast)


def with_copy_counts(df: DataFrame, plan: MixPlan, share: float = 1.0) -> DataFrame:
    """Add ``source_size``, ``target`` and the number of sampled ``copies`` to rows with ``source`` and ``draw``."""
    sources = plan.sources.filter(col("share") == share).drop("share")
    if plan.fits_broadcast:
        joined = null_safe_join(df, broadcast(sources), ["source"], "left")
    else:
        joined = salted_join(df, sources, ["source"], ["draw"])
    copies = col("epochs") + (col("draw") < col("threshold")).cast("int")
    return joined.withColumn("copies", coalesce(copies, lit(0))).drop(
        "epochs", "threshold"
    )


def build_mixed_corpus(
    docs: DataFrame, plan: MixPlan, share: float = 1.0, seed: int = 0
) -> DataFrame:
    """Return one row per sampled copy of each document, with copies numbered from 1 in ``epoch``.

    ``seed`` must match the one passed to ``compute_doc_stats``. Sources missing from the plan are dropped.
    """
    hashed = docs.select("source", draw(seed).alias("draw"), struct("*").alias("row"))
    sampled = with_copy_counts(hashed, plan, share).filter("copies > 0")
    exploded = sampled.select("row", explode(sequence(lit(1), "copies")).alias("epoch"))
    return exploded.select(
        col("row").withField("epoch", col("epoch")).alias("row")
    ).select("row.*")


def _solve_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Solve for words per unit of weight by water-filling, until uncapped sources absorb the remaining budget."""
    rate = 0.0
    while True:
        is_capped = col("weight") * rate >= col("limit")
        totals = sources.agg(
            F.sum(when(is_capped, col("limit"))), F.sum(when(~is_capped, col("weight")))
        )
        capped_words, uncapped_weight = totals.first()
        next_rate = (
            (budget - (capped_words or 0.0)) / uncapped_weight
            if uncapped_weight
            else rate
        )
        if next_rate <= rate:
            return rate
        rate = next_rate


def _compute_sampling_thresholds(
    doc_stats: DataFrame, targets: DataFrame, fits_broadcast: bool
) -> DataFrame:
    """For each target with a partial epoch, compute the hash threshold that best fills the remaining budget."""
    remainder = col("target") - col("epochs") * col("source_size")
    pending = targets.select(
        "source",
        "share",
        remainder.alias("budget"),
        lit(0).cast("bigint").alias("parent"),
    )
    pending = pending.filter("budget > 0")
    thresholds = []
    candidates = doc_stats.select("source", "size", "draw").filter("size > 0")

    for shift in range(SAMPLE_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        candidates = candidates.withColumn("bucket", shiftright("draw", shift))
        boundaries = checkpoint(_find_boundary_buckets(candidates, pending))
        round_up = (2 * col("budget") >= col("words")).cast("int")
        resolved = boundaries.filter("least = greatest")
        thresholds.append(
            resolved.select(
                "source", "share", (col("least") + round_up).alias("threshold")
            )
        )

        splittable = boundaries.filter("least < greatest")
        if splittable.isEmpty():
            break
        buckets = splittable.select("source", "bucket")
        buckets = broadcast(buckets) if fits_broadcast else buckets
        candidates = checkpoint(
            null_safe_join(candidates, buckets, ["source", "bucket"], "left_semi")
        )
        pending = splittable.select(
            "source", "share", "budget", col("bucket").alias("parent")
        )
    return reduce(DataFrame.unionByName, thresholds)


def _find_boundary_buckets(candidates: DataFrame, budgets: DataFrame) -> DataFrame:
    """Find the ``bucket`` that exhausts each budget within its ``parent``, and the ``budget`` remaining for it."""
    histogram = candidates.groupBy("source", "bucket").agg(
        F.sum("size").alias("words"),
        F.min("draw").alias("least"),
        F.max("draw").alias("greatest"),
    )
    histogram = histogram.withColumn("parent", shiftright("bucket", _BUCKET_BITS))
    prior_words = F.sum("words").over(
        Window.partitionBy("source", "share").orderBy("bucket")
    ) - col("words")
    remaining = null_safe_join(histogram, budgets, ["source", "parent"]).withColumn(
        "budget", col("budget") - prior_words
    )
    return remaining.filter("budget >= 0 AND budget < words")
