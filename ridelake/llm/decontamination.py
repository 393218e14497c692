"""Benchmark decontamination: find documents that contain exact or approximate matches of evaluation items.

Passages are sliding windows starting at every character of an item, so partial quotes are detected too. Matching uses
``qgram_filter`` and ignores case, punctuation and layout. The corpus is scanned without a shuffle: whole items are
broadcast in blocks of bounded size, with one pass over the corpus per block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    isnotnull,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from ridelake.llm.corpus import doc_key_columns, packed
from ridelake.llm.phrases import PhraseIndex
from ridelake.llm.qgram_filter import PassageIndex
from ridelake.llm.text import (
    normalize_texts,
    map_text_slices,
    sanitize_utf8,
    iter_slices,
)
from ridelake.operators.keyed import null_safe_join
from ridelake.sources.workspace import checkpoint

_HITS_SCHEMA = "doc_id BIGINT, checksum BIGINT, item_id BIGINT, passages BIGINT, edits BIGINT, start BIGINT, end BIGINT"
# Maximum number of document keys to broadcast. At two integers per key, the hash table stays under 100 MB.
_BROADCAST_IDENTITIES = 1 << 20


@dataclass(frozen=True)
class ContaminationDetector:
    """Detect documents that match a passage of a benchmark item with at most ``error_rate`` edits per character.

    A passage is any substring of ``passage_chars`` characters of the normalized item; a shorter item is a single
    passage. Items shorter than ``min_item_chars`` must match exactly and on word boundaries, to avoid false positives.
    Items that are null or contain no words never match. Duplicate items are reported under their smallest id. Each
    task indexes roughly ``block_passages * passage_chars`` characters.
    """

    passage_chars: int = 80
    error_rate: float = 0.1
    q: int = 8
    min_item_chars: int = 30
    block_passages: int = 30_000

    def __post_init__(self) -> None:
        if (
            not 2 <= self.q <= self.min_item_chars <= self.passage_chars
            or not 0 <= self.error_rate < 1 / self.q
        ):
            raise ValueError(
                "2 <= q <= min_item_chars <= passage_chars and 0 <= error_rate < 1 / q must hold"
            )

    def items(self, benchmark: DataFrame) -> DataFrame:
        """Return each distinct normalized benchmark ``text`` as ``item``, with its smallest ``item_id``."""
        normalized = benchmark.select(
            "item_id", map_text_slices(_normalize_items, "STRING").alias("item")
        )
        non_empty = normalized.filter(col("item") != "")
        return non_empty.groupBy("item").agg(
            F.min("item_id").cast("bigint").alias("item_id")
        )

    def hits(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return each row's matches: ``doc_id``, ``checksum``, ``item_id``, ``passages``, ``edits`` and a span.

        The span covers the best match of each passage, with ties going to the earliest. ``start`` (inclusive) and
        ``end`` (exclusive) are zero-based code point offsets into the original text.
        """
        items = checkpoint(self.items(benchmark))
        total_chars = items.agg(F.sum(length("item"))).first()[0] or 0
        num_blocks = max(
            math.ceil(total_chars / (self.block_passages * self.passage_chars)), 1
        )
        block_id = pmod(xxhash64("item"), lit(num_blocks))
        texts = docs.select(*doc_key_columns(), sanitize_utf8().alias("text"))
        block_hits = (
            self._search(texts, items.filter(block_id == block))
            for block in range(num_blocks)
        )
        return reduce(DataFrame.unionByName, block_hits)

    def report(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return ``doc_id``, a ``contaminated`` flag and ``quotes`` sorted by ``item_id`` for every input row.

        Each quote holds the ``item_id``, the number of matching ``passages``, their minimum ``edits`` and their
        overall span. Null and empty texts are never flagged, and an empty benchmark flags nothing. Rows with null or
        duplicate ids are each evaluated on their own text. Empty input yields an empty result.
        """
        quotes = (
            self.hits(docs, benchmark)
            .distinct()
            .groupBy("doc_id", "checksum", "item_id")
            .agg(
                F.sum("passages").alias("passages"),
                F.min("edits").alias("edits"),
                F.min("start").alias("start"),
                F.max("end").alias("end"),
            )
            .groupBy("doc_id", "checksum")
            .agg(
                sort_array(
                    collect_list(struct("item_id", "passages", "edits", "start", "end"))
                ).alias("quotes")
            )
        )
        return null_safe_join(
            docs.select(*doc_key_columns()), quotes, ["doc_id", "checksum"], "left"
        ).select(
            "doc_id",
            isnotnull("quotes").alias("contaminated"),
            coalesce("quotes", array()).alias("quotes"),
        )

    def drop_contaminated(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the rows that ``report`` does not flag as contaminated, unchanged.

        The contaminated keys are broadcast when there are few enough; otherwise the anti join shuffles the text data.
        """
        contaminated_keys = checkpoint(
            self.hits(docs, benchmark).select("doc_id", "checksum").distinct()
        )
        if contaminated_keys.count() <= _BROADCAST_IDENTITIES:
            contaminated_keys = broadcast(contaminated_keys)
        return null_safe_join(
            packed(docs), contaminated_keys, ["doc_id", "checksum"], "left_anti"
        ).select("row.*")

    def _search(self, texts: DataFrame, items: DataFrame) -> DataFrame:
        broadcast_items = texts.sparkSession.sparkContext.broadcast(
            items.toArrow().to_pydict()
        )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            indexes = list(
                self._indexes(
                    broadcast_items.value["item"], broadcast_items.value["item_id"]
                )
            )
            if not indexes:
                return
            for batch in batches:
                for (offset, text_slice), (index, item_ids) in product(
                    iter_slices(batch["text"]), indexes
                ):
                    matches = index.quotes(text_slice)
                    row_indices = offset + matches.pop("row")
                    doc_keys = {
                        name: batch[name].take(row_indices)
                        for name in ("doc_id", "checksum")
                    }
                    yield pa.record_batch(
                        {
                            **doc_keys,
                            "item_id": item_ids.take(matches.pop("item")),
                            **matches,
                        }
                    )

        return texts.mapInArrow(search_partition, _HITS_SCHEMA)

    def _indexes(
        self, items: list[str], ids: list[int]
    ) -> Iterator[tuple[PassageIndex | PhraseIndex, pa.Array]]:
        """Yield an ``(index, item_ids)`` pair for the long items and one for the short items, skipping empty groups."""
        long_items = {
            item: item_id
            for item, item_id in zip(items, ids)
            if len(item) >= self.min_item_chars
        }
        short_items = {
            item: item_id for item, item_id in zip(items, ids) if item not in long_items
        }
        if long_items:
            index = PassageIndex(
                list(long_items), self.q, self.error_rate, self.passage_chars
            )
            yield index, pa.array(long_items.values(), pa.int64())
        if short_items:
            yield PhraseIndex(list(short_items)), pa.array(
                short_items.values(), pa.int64()
            )


def _normalize_items(items: pa.Array) -> pa.Array:
    return pa.array(
        [item.rstrip() for item in normalize_texts(items).strings()], pa.string()
    )
