"""Exact Jaccard similarity join on word shingles, implemented as a blocked sparse matrix product.

Given the document-by-shingle incidence matrix A, the pairwise intersection sizes are A times its transpose. The join
computes only the tiles of that product in which a pair can meet the threshold:

1. **Column sums.** Each row block shuffles partial counts to the column blocks and receives the global totals. This
   pre-aggregation limits skew: a shingle found in a third of the corpus yields one entry per block, not per document.
2. **Size filtering.** Columns with a single entry contribute to no overlap and are pruned. Rows left with fewer entries
   than the threshold times their original size cannot match and are pruned too.
3. **Equivalence classes.** Rows with the same size and remaining columns have identical overlaps, so they are
   deduplicated to one representative. This covers exact duplicates and documents generated from a template.
4. **Tiling.** Two matching rows share one of the rarest columns of both (prefix filtering). Each such column assigns
   its rows to the group of its first row, the anchor. Large groups are split into blocks; each block pair is a tile.
5. **Multiplication.** Each tile accumulates overlap counts and drops pairs below the minimum for their sizes. It emits
   a link count and one edge per row, never the pairs themselves. The edges are merged into connected components.

Shingles are compared by 64-bit hash. Nothing is sampled or capped. Counting links among near-duplicates that all differ
in their shared shingles is quadratic, although tile size stays bounded. Clustering them is not: tiles whose rows are
already known to be connected cannot change a component and are skipped.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ridelake.llm.corpus import doc_key_columns, select_one_row_per_key
from ridelake.llm.incidence import label_components, count_overlaps, build_shingle_sets
from ridelake.llm.text import lengths_to_offsets, sanitize_utf8, find_run_starts
from ridelake.operators.components import with_component
from ridelake.operators.keyed import null_safe_join, salted_join
from ridelake.session import get_shuffle_partitions
from ridelake.sources.workspace import checkpoint

_ROW_OVERHEAD_BYTES = 64
_ROW_BLOCKS_PER_COLUMN_BLOCK = 2
# Counts are shuffled as one Spark row per block pair. Blocks grow with the corpus so each row covers this much text.
_BYTES_PER_BLOCK_PAIR = 1 << 14
_COUNTS_SCHEMA = "row_block BIGINT, column_block BIGINT, tags BINARY, counts BINARY"
_ROWS_SCHEMA = "doc_id BIGINT, checksum BIGINT, size BIGINT, shared BIGINT, signature BINARY, columns BINARY, prefix ARRAY<BIGINT>"
_LINKS_SCHEMA = "node BIGINT, root BIGINT, links BIGINT"


@dataclass(frozen=True)
class JaccardJoin:
    """Link documents whose ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``threshold``.

    The other fields limit per-task memory and never affect the result. A row block is built from at most roughly
    ``block_bytes`` of text and uses ten times that in memory; for a large corpus, set it as high as executor memory
    allows. Each side of a tile is limited to roughly ``tile_rows`` rows and ``tile_entries`` entries.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    block_bytes: int = 1 << 24
    tile_rows: int = 768
    tile_entries: int = 1 << 20

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and a shingle needs a word"
            )

    def components(self, docs: DataFrame, count_links: bool = True) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id``, ``n_links``, ``kept`` and ``checksum`` for each row.

        ``component_id`` is the smallest id in the row's connected component, and ``kept`` flags one row with that id
        per component. The threshold is inclusive. Null or blank text has no shingles and no links. Duplicate rows are
        linked like any other duplicates. ``component_id`` is null only if every id in the component is null. Empty
        input returns an empty DataFrame.

        If ``count_links`` is false, ``n_links`` is omitted. The components are the same, and the cost of a large
        near-duplicate cluster is linear in its size.
        """
        rows = checkpoint(
            self._reduced_rows(docs).withColumn("row", monotonically_increasing_id())
        )
        sort_key = struct(isnull("doc_id").alias("no_id"), "doc_id", "checksum", "row")
        classes = checkpoint(
            rows.filter("signature IS NOT NULL")
            .groupBy("signature", "size", "shared")
            .agg(
                F.min("row").alias("node"),
                count("*").alias("members"),
                F.min(sort_key).alias("senior"),
            )
        )
        representatives = rows.filter("columns IS NOT NULL").select(
            col("row").alias("node"), "columns", "prefix"
        )
        find_links = self._all_links if count_links else self._spanning_links
        links = find_links(self._places(representatives, classes), representatives)

        # Give rows without a signature a unique join key to avoid skew on the null key.
        join_key = coalesce(
            "signature", col("row").cast("string").cast("binary")
        ).alias("signature")
        members = rows.select("doc_id", "checksum", "size", "row", join_key)
        is_singleton = isnull("first")
        components_df = salted_join(
            members, self._linked_classes(classes, links), ["signature"], ["row"]
        ).select(
            "doc_id",
            col("size").alias("n_shingles"),
            when(is_singleton, col("doc_id"))
            .otherwise(col("first.doc_id"))
            .alias("component_id"),
            coalesce("n_links", lit(0)).alias("n_links"),
            (is_singleton | (col("row") == col("first.row"))).alias("kept"),
            "checksum",
        )
        return components_df if count_links else components_df.drop("n_links")

    def drop_near_copies(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to exactly one row per component, keeping the row with the smallest id and all its columns."""
        retained_df = self.components(docs, count_links=False).filter("kept")
        return select_one_row_per_key(
            docs, retained_df.select("doc_id", "checksum").distinct()
        )

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def _is_enough[T: (np.ndarray, Column)](self, overlap: T, size_sum: T) -> T:
        """Check, in integer arithmetic, if ``overlap`` meets the threshold for sets whose sizes total ``size_sum``."""
        ratio = self._ratio
        return (
            overlap * (ratio.numerator + ratio.denominator)
            >= size_sum * ratio.numerator
        )

    def _reduced_rows(self, docs: DataFrame) -> DataFrame:
        """Compute column sums and prune the matrix (steps 1 and 2).

        Both passes over the row blocks reuse a single shuffle of the texts, the most compact representation of A.
        """
        text_bytes, num_docs = docs.agg(F.sum(octet_length("text")), count("*")).first()
        total_bytes = (text_bytes or 0) + num_docs * _ROW_OVERHEAD_BYTES
        min_blocks = max(
            math.ceil(total_bytes / self.block_bytes),
            math.isqrt(total_bytes // _BYTES_PER_BLOCK_PAIR),
        )
        row_blocks = max(min_blocks, get_shuffle_partitions(docs.sparkSession))
        column_blocks = math.ceil(row_blocks / _ROW_BLOCKS_PER_COLUMN_BLOCK)

        texts = docs.select(*doc_key_columns(), sanitize_utf8().alias("text"))
        texts = texts.withColumn(
            "row_block", pmod(xxhash64("doc_id", "checksum"), lit(row_blocks))
        )
        counts = texts.groupBy("row_block").applyInArrow(
            lambda block: self._count(block, column_blocks), _COUNTS_SCHEMA
        )
        totals = counts.groupBy("column_block").applyInArrow(
            _sum_shared_counts, _COUNTS_SCHEMA
        )
        cogrouped = texts.groupBy("row_block").cogroup(totals.groupBy("row_block"))
        return cogrouped.applyInArrow(
            lambda block, totals: self._reduce(block, totals, column_blocks),
            _ROWS_SCHEMA,
        )

    def _count(self, block: pa.Table, column_blocks: int) -> pa.Table:
        """Compute the partial column sums of a row block, partitioned by column block."""
        shingle_sets = build_shingle_sets(
            block["text"].combine_chunks(), self.shingle_words
        )
        slots, counts = np.unique(
            _compute_slots(shingle_sets, column_blocks), return_counts=True
        )
        block_starts = find_run_starts(slots >> 32)
        return pa.table(
            {
                "row_block": pa.repeat(block["row_block"][0], len(block_starts)),
                "column_block": slots[block_starts] >> 32,
                "tags": _serialize_arrays(
                    np.split(slots.astype(np.uint32), block_starts)[1:]
                ),
                "counts": _serialize_arrays(
                    np.split(counts.astype(np.uint32), block_starts)[1:]
                ),
            }
        )

    def _reduce(
        self, block: pa.Table, totals: pa.Table, column_blocks: int
    ) -> pa.Table:
        """Drop single-entry columns from a row block. Only the first row per class stores its columns and prefix."""
        shingle_sets = build_shingle_sets(
            block["text"].combine_chunks(), self.shingle_words
        )
        sizes = [len(shingles) for shingles in shingle_sets]
        frequencies = np.split(
            _look_up_totals(_compute_slots(shingle_sets, column_blocks), totals),
            lengths_to_offsets(sizes)[1:-1],
        )

        reduced_rows = []
        seen_signatures = set()
        ratio = self._ratio
        for shingles, frequency in zip(shingle_sets, frequencies):
            columns = shingles[frequency > 1]
            row = {"size": len(shingles), "shared": len(columns)}
            slack = len(columns) - math.ceil(ratio * len(shingles))
            if len(columns) and slack >= 0:
                row["signature"] = xxhash.xxh3_128_digest(
                    columns.tobytes(), seed=len(shingles)
                )
                if row["signature"] not in seen_signatures:
                    seen_signatures.add(row["signature"])
                    prefix_indices = np.argsort(
                        frequency[frequency > 1], kind="stable"
                    )[: slack + 1]
                    row |= {
                        "columns": columns.tobytes(),
                        "prefix": columns[prefix_indices].view(np.int64),
                    }
            reduced_rows.append(row)

        field_types = {
            "size": pa.int64(),
            "shared": pa.int64(),
            "signature": pa.binary(),
            "columns": pa.binary(),
        }
        table = pa.Table.from_pylist(
            reduced_rows, pa.schema({**field_types, "prefix": pa.list_(pa.int64())})
        )
        return table.add_column(0, "doc_id", block["doc_id"]).add_column(
            1, "checksum", block["checksum"]
        )

    def _places(self, representatives: DataFrame, classes: DataFrame) -> DataFrame:
        """Assign classes to blocks (step 4).

        Returns one row per class and ``anchor`` group, with its ``block`` index and the group's number of ``blocks``.
        """
        prefixes = representatives.join(classes.select("node"), "node").select(
            "node", explode("prefix").alias("column")
        )
        prefix_stats = prefixes.groupBy("column").agg(
            F.min("node").alias("anchor"), count("*").alias("holders")
        )
        node_anchors = null_safe_join(
            prefixes, prefix_stats.filter("holders > 1"), ["column"]
        )
        node_anchors = node_anchors.groupBy("node").agg(
            sort_array(collect_set("anchor")).alias("anchors")
        )
        nodes = checkpoint(
            node_anchors.join(
                classes.select("node", "size", "shared", "members"), "node"
            )
        )

        assignments = nodes.select("*", posexplode("anchors").alias("rank", "anchor"))
        num_blocks = self._blocks_for(count("*"), F.sum("shared")).alias("blocks")
        return null_safe_join(
            assignments, assignments.groupBy("anchor").agg(num_blocks), ["anchor"]
        ).select(
            "anchor",
            "node",
            "size",
            "members",
            F.slice("anchors", 1, col("rank")).alias("earlier_anchors"),
            _assign_block("blocks").alias("block"),
            "blocks",
        )

    def _blocks_for(self, num_rows: Column, num_entries: Column) -> Column:
        return ceil(
            greatest(num_rows / self.tile_rows, num_entries / self.tile_entries)
        )

    def _all_links(
        self, assignments: DataFrame, representatives: DataFrame
    ) -> DataFrame:
        """Compare all block pairs within each group, counting every link exactly once."""
        return self._multiply(
            assignments, sequence(lit(0), col("blocks") - 1), representatives
        )

    def _spanning_links(
        self, assignments: DataFrame, representatives: DataFrame
    ) -> DataFrame:
        """Find a subset of links that yields the same connected components as ``_all_links``.

        Each block is first compared only with itself and its neighbours in a binary tree of the group's blocks. In a
        group of near-duplicates this connects almost all rows, so only the rest are compared with the whole group.
        """
        assignments = assignments.withColumn(
            "earlier_anchors", F.array().cast("array<bigint>")
        )
        block = col("block")
        adjacent_blocks = F.array(
            block, floor((block - 1) / 2), 2 * block + 1, 2 * block + 2
        )
        links = self._multiply(
            assignments,
            F.filter(adjacent_blocks, lambda b: b.between(0, col("blocks") - 1)),
            representatives,
        )
        # In groups with one or two blocks, every block pair has already been compared.
        pending_df = assignments.filter("blocks > 2")
        if pending_df.isEmpty():
            return links

        link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
        root_links = checkpoint(
            with_component(link_counts, _links_to_edges(links), "node", "root")
        )
        pending_with_roots = pending_df.join(
            root_links.drop("links"), "node", "left"
        ).withColumn("root", coalesce("root", "node"))
        return root_links.unionByName(
            self._outsiders_links(checkpoint(pending_with_roots), representatives)
        )

    def _outsiders_links(
        self, assignments: DataFrame, representatives: DataFrame
    ) -> DataFrame:
        """Find links for classes outside their group's largest component, assigning them negative block indices."""
        component_sizes = assignments.groupBy("anchor", "root").agg(
            count("*").alias("rows"), F.sum("size").alias("entries")
        )
        largest = F.max(struct("rows", "entries", "root"))
        outer_blocks = self._blocks_for(
            F.sum("rows") - largest["rows"], F.sum("entries") - largest["entries"]
        )
        groups = component_sizes.groupBy("anchor").agg(
            largest["root"].alias("core"), outer_blocks.alias("outer_blocks")
        )
        disconnected_df = null_safe_join(
            assignments, groups.filter("outer_blocks > 0"), ["anchor"]
        )

        in_largest = col("root") == col("core")
        block = when(in_largest, col("block")).otherwise(
            -1 - _assign_block("outer_blocks")
        )
        other_blocks = sequence(
            -col("outer_blocks"), when(in_largest, -1).otherwise(col("blocks") - 1)
        )
        return self._multiply(
            disconnected_df.withColumn("block", block), other_blocks, representatives
        )

    def _multiply(
        self, assignments: DataFrame, other_blocks: Column, representatives: DataFrame
    ) -> DataFrame:
        """Compute links in the tiles formed by pairing each class's ``block`` with ``other_blocks`` in its group."""
        replicated_df = assignments.join(
            representatives.drop("prefix"), "node"
        ).withColumn("other", explode(other_blocks))
        tiles = replicated_df.withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        return checkpoint(
            tiles.groupBy("anchor", "low", "high").applyInArrow(
                lambda tile: self._link(tile), _LINKS_SCHEMA
            )
        )

    def _link(self, tile: pa.Table) -> pa.Table:
        """Return each linked class's smallest reachable node and linked document count within the tile (step 5)."""
        tile = tile.sort_by("node")
        nodes, sizes, member_counts, blocks = (
            tile[name].to_numpy() for name in ("node", "size", "members", "block")
        )
        overlaps = count_overlaps(_deserialize_arrays(tile["columns"], np.uint64))
        adjacency = self._is_enough(overlaps.astype(np.int64), sizes[:, None] + sizes)

        # Avoid double counting: a pair belongs only to the tile of its two blocks, in the first group containing both.
        sides = nodes if tile["low"][0] == tile["high"][0] else blocks
        adjacency &= sides[:, None] != sides
        earlier_anchors = list(tile["earlier_anchors"].to_numpy())
        if sum(len(anchors) > 0 for anchors in earlier_anchors) > 1:
            adjacency &= count_overlaps(earlier_anchors) == 0

        roots = label_components(adjacency)
        has_links = roots >= 0
        return pa.table(
            {
                "node": nodes[has_links],
                "root": nodes[roots[has_links]],
                "links": adjacency[has_links] @ member_counts,
            }
        )

    def _linked_classes(self, classes: DataFrame, links: DataFrame) -> DataFrame:
        """Return the link count and the component's ``first`` row for each ``signature`` whose rows have links."""
        inter_class_links = links.groupBy("node").agg(F.sum("links").alias("outward"))
        intra_class_links = when(
            self._is_enough(col("shared"), 2 * col("size")), col("members") - 1
        ).otherwise(0)
        n_links = (coalesce("outward", lit(0)) + intra_class_links).alias("n_links")
        link_counts = classes.join(inter_class_links, "node", "left").select(
            "signature", "node", "senior", n_links
        )

        components_df = checkpoint(
            with_component(
                link_counts.filter("n_links > 0"),
                _links_to_edges(links),
                "node",
                "component",
            )
        )
        first_rows = components_df.groupBy("component").agg(
            F.min("senior").alias("first")
        )
        return salted_join(components_df, first_rows, ["component"], ["node"]).select(
            "signature", "n_links", "first"
        )


def _assign_block(num_blocks_col: str) -> Column:
    return pmod(xxhash64("node"), col(num_blocks_col))


def _links_to_edges(links: DataFrame) -> DataFrame:
    return links.select(col("node").alias("a"), col("root").alias("b"))


def _compute_slots(shingle_sets: list[np.ndarray], column_blocks: int) -> np.ndarray:
    """Map each shingle to a counter slot, with the column block in the high bits and a 32-bit tag in the low bits.

    Tags halve the shuffle size. A collision overestimates the frequency of both shingles, which may retain a prunable
    column but does not change any overlap.
    """
    hashes = np.concatenate(shingle_sets).view(np.int64)
    return ((hashes >> 32) % column_blocks << 32) | (hashes & 0xFFFFFFFF)


def _sum_shared_counts(counts: pa.Table) -> pa.Table:
    """Sum a column block's partial counts and return, per row block, the totals greater than 1 for its columns."""
    tags = _deserialize_arrays(counts["tags"], np.uint32)
    _, tag_indices = np.unique(np.concatenate(tags), return_inverse=True)
    sums = np.bincount(
        tag_indices, np.concatenate(_deserialize_arrays(counts["counts"], np.uint32))
    )
    totals = np.minimum(sums, np.iinfo(np.uint32).max).astype(np.uint32)[tag_indices]
    totals = np.split(
        totals, lengths_to_offsets([len(block_tags) for block_tags in tags])[1:-1]
    )
    shared_tags = _serialize_arrays(
        [block_tags[total > 1] for block_tags, total in zip(tags, totals)]
    )
    result = counts.select(["row_block", "column_block"]).append_column(
        "tags", shared_tags
    )
    return result.append_column(
        "counts", _serialize_arrays([total[total > 1] for total in totals])
    )


def _look_up_totals(slots: np.ndarray, totals: pa.Table) -> np.ndarray:
    totals = totals.sort_by("column_block")
    blocks = zip(
        totals["column_block"].to_numpy(),
        _deserialize_arrays(totals["tags"], np.uint32),
    )
    shared_slots = np.concatenate(
        [*((block << 32) | tags for block, tags in blocks), [np.iinfo(np.int64).max]]
    )
    counts = np.concatenate([*_deserialize_arrays(totals["counts"], np.uint32), [1]])
    indices = np.searchsorted(shared_slots, slots)
    return np.where(shared_slots[indices] == slots, counts[indices], 1)


def _serialize_arrays(arrays: list[np.ndarray]) -> pa.Array:
    return pa.array([array.tobytes() for array in arrays], pa.binary())


def _deserialize_arrays(column: pa.ChunkedArray, dtype: type) -> list[np.ndarray]:
    return [np.frombuffer(value, dtype) for value in column.to_pylist()]
