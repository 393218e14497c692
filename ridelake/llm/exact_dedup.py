"""Exact deduplication using a tree merge of sorted digest runs.

Each partition sorts its document digests into runs. The digest space is split into one range per partition, and each
range is reduced along its own binomial tree: at each level, partitions whose ids differ in one bit exchange the halves
of their runs that the other owns. All trees advance together, so no partition grows much beyond its initial size, and
even a heavily duplicated text reaches its root as only a few entries.

A multiway merge covers several levels in one shuffle. Each merge keeps the entry with the smallest rank for each text.
To guard against hash collisions, equal digests count as duplicates only if the length and an independent checksum also
match. The text itself is never shuffled to find duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnull,
    lit,
    lower,
    lpad,
    monotonically_increasing_id,
    octet_length,
    sha2,
    substring,
    unhex,
    when,
    xxhash64,
)

from ridelake.llm.corpus import doc_key_columns, select_one_row_per_key, text_or_empty
from ridelake.llm.text import find_run_starts
from ridelake.operators.keyed import salted_join
from ridelake.sources.workspace import checkpoint

# SHA-256, length and checksum.
_KEY_BYTES = 32 + 8 + 8
# Big-endian so that entries sort as byte strings: by text key, with the row to keep first among duplicates.
_ENTRY_DTYPE = np.dtype(
    [
        ("key", f"V{_KEY_BYTES}"),
        ("no_id", "?"),
        ("rank", ">u8"),
        ("row", ">i8"),
        ("copies", ">i8"),
    ]
)
# XOR masks that convert an id to its sort rank.
_RANK_MASKS = {"smallest": np.uint64(1 << 63), "largest": np.uint64((1 << 63) - 1)}
_RUNS_SCHEMA = "partition BIGINT, run BINARY"
_GROUPS_SCHEMA = "key BINARY, keep_id BIGINT, keep_row BIGINT, copies BIGINT"


def find_duplicate_groups(
    docs: DataFrame, keep: str = "smallest", levels_per_round: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``checksum`` for every input row.

    Texts are compared byte for byte, with null treated as empty. ``keep`` selects whether each group retains the row
    with the ``smallest`` or ``largest`` id; null ids rank last. Identical rows also count as duplicates, and exactly
    one row per group is marked ``kept``. Empty input yields an empty result.

    Each round merges the runs of ``2 ** levels_per_round`` partitions at once.
    """
    if keep not in _RANK_MASKS or levels_per_round < 1:
        raise ValueError(
            "keep must be 'smallest' or 'largest', and a round must cover at least one level"
        )
    text = text_or_empty()
    collision_checks = [
        lpad(F.hex(value), 16, "0") for value in (octet_length(text), xxhash64(text))
    ]
    key = unhex(concat(sha2(text, 256), *collision_checks))
    digests = checkpoint(
        docs.select(
            *doc_key_columns(),
            key.alias("key"),
            monotonically_increasing_id().alias("row"),
        )
    )

    is_unique = isnull("copies")
    return salted_join(
        digests, tree_merge(digests, keep, levels_per_round), ["key"], ["row"]
    ).select(
        "doc_id",
        when(is_unique, col("doc_id")).otherwise(col("keep_id")).alias("keep_id"),
        coalesce("copies", lit(1)).alias("group_size"),
        (is_unique | (col("row") == col("keep_row"))).alias("kept"),
        lower(F.hex(substring("key", 1, 32))).alias("text_sha256"),
        "checksum",
    )


def drop_exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """Return one row per distinct text, as selected by ``find_duplicate_groups``, preserving all columns."""
    return select_one_row_per_key(
        docs, find_duplicate_groups(docs, keep).filter("kept")
    )


def tree_merge(digests: DataFrame, keep: str, levels_per_round: int) -> DataFrame:
    """Reduce rows of ``key``, ``doc_id`` and a unique ``row`` id to the duplicated keys, each with the row to keep."""
    levels = max((digests.rdd.getNumPartitions() - 1).bit_length(), 1)
    rank_mask = _RANK_MASKS[keep]
    first_levels_left, *later_levels_left = [
        *range(levels - levels_per_round, 0, -levels_per_round),
        0,
    ]

    def sort_and_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _partition_run(
                _merge_runs(_build_entries(batch, rank_mask)),
                TaskContext.get().partitionId(),
                levels,
                first_levels_left,
            ).to_batches()

    def make_merge_step(levels_left: int) -> Callable[[pa.Table], pa.Table]:
        return lambda runs: _partition_run(
            _merge_runs(_deserialize_runs(runs)),
            runs["partition"][0].as_py(),
            levels,
            levels_left,
        )

    runs = digests.select("key", "doc_id", "row").mapInArrow(
        sort_and_partition, _RUNS_SCHEMA
    )
    for levels_left in later_levels_left:
        runs = runs.groupBy("partition").applyInArrow(
            make_merge_step(levels_left), _RUNS_SCHEMA
        )
    return runs.groupBy("partition").applyInArrow(
        lambda runs: _groups(_merge_runs(_deserialize_runs(runs)), rank_mask),
        _GROUPS_SCHEMA,
    )


def _build_entries(batch: pa.RecordBatch, rank_mask: np.uint64) -> np.ndarray:
    entries = np.empty(len(batch), _ENTRY_DTYPE)
    entries["key"] = np.frombuffer(
        b"".join(batch["key"].to_pylist()), _ENTRY_DTYPE["key"]
    )
    entries["no_id"] = batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
    entries["rank"] = (
        batch["doc_id"].fill_null(0).to_numpy().view(np.uint64) ^ rank_mask
    )
    entries["row"] = batch["row"].to_numpy()
    entries["copies"] = 1
    return entries


def _deserialize_runs(runs: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(runs["run"].to_pylist()), _ENTRY_DTYPE)


def _merge_runs(entries: np.ndarray) -> np.ndarray:
    """Return one sorted run with one entry per text. The stable sort detects presorted runs and only merges them."""
    entries = entries[
        np.argsort(entries.view(f"S{_ENTRY_DTYPE.itemsize}"), kind="stable")
    ]
    group_starts = find_run_starts(entries["key"])
    merged = entries[group_starts]
    merged["copies"] = np.add.reduceat(entries["copies"], group_starts)
    return merged


def _partition_run(
    run: np.ndarray, partition: int, levels: int, levels_left: int
) -> pa.Table:
    """Split a run among this round's target partitions, whose ids share the source's low ``levels_left`` bits."""
    leading_bits = run.view(
        [("prefix", ">u4"), ("rest", f"V{_ENTRY_DTYPE.itemsize - 4}")]
    )["prefix"].astype(np.int64)
    targets = (leading_bits >> (32 - levels + levels_left) << levels_left) | (
        partition % (1 << levels_left)
    )
    chunk_starts = find_run_starts(targets)
    chunks = [chunk.tobytes() for chunk in np.split(run, chunk_starts)[1:]]
    return pa.table(
        {"partition": targets[chunk_starts], "run": pa.array(chunks, pa.binary())}
    )


def _groups(run: np.ndarray, rank_mask: np.uint64) -> pa.Table:
    run = run[run["copies"] > 1]
    return pa.table(
        {
            "key": pa.array(run["key"].tolist(), pa.binary()),
            "keep_id": pa.array(
                (run["rank"] ^ rank_mask).view(np.int64), mask=run["no_id"].copy()
            ),
            "keep_row": run["row"].astype(np.int64),
            "copies": run["copies"].astype(np.int64),
        }
    )
