"""Deduplicate passages across documents using a partitioned, word-level suffix tree.

The suffix tree of a whole corpus is too large for one machine, but the subtree under any prefix can
be built independently. Prefixes are extended until their subtrees fit in memory: one word is enough
if it is rare, while common words need longer prefixes. See Mansour et al., "ERA: efficient serial
and parallel suffix tree construction for very long strings" (VLDB 2011).

All suffixes under an internal node at least ``min_words`` deep start with the same repeated
passage. Subtrees can be truncated at that depth, because a longer repeat appears as a chain of such
nodes, whose windows overlap in the document and merge into the maximal repeat. Words are compared
byte by byte; hashes are only used for partitioning.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from matchlake.llm.arrays import (
    combine_hashes,
    column_to_numpy,
    run_bounds,
    slices_by_weight,
    sliding_argmin,
    window_hashes,
)
from matchlake.llm.passages import (
    Anchors,
    build_span_mask,
    merge_text_spans,
    encode_spans,
    group_spans_by_document,
    suspect_passages,
    remove_masked_bytes,
)
from matchlake.llm.shards import coalesce_tables, map_shards, shard_count, assign_shards
from matchlake.llm.steps import (
    join_on_document_keys,
    select_corpus_columns,
    stored,
    stores_result,
    total_bytes,
)
from matchlake.llm.texts import (
    MAX_BATCH_BYTES,
    TextBuffer,
    apply_in_batches,
    split_batches,
)

MIN_WORDS = 13
GROUP_BYTES = 40 * 2**20

_SUFFIX_OVERHEAD = 40
_TYPICAL_WORD_BYTES = 6

# Maps each prefix length to the sorted hashes of the prefixes whose subtrees are too large, and the
# minimum doc_id in each of those subtrees.
OversizedPrefixes = dict[int, tuple[np.ndarray, np.ndarray]]


def remove_duplicate_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed`` and the deduplicated ``text`` per document.

    A word is removed if it is part of ``min_words`` consecutive words that also occur in an input
    document with a smaller id. Whitespace outside the removed passages is preserved. Rows with the
    same id are not deduplicated against each other, and rows with a null id are excluded from
    matching. Null text is returned as an empty string.
    """

    @arrow_udf("n_words long, n_removed long, kept binary")
    def remove_spans(column: pa.Array, spans: pa.Array) -> pa.Array:
        return apply_in_batches(_remove_word_spans, column, spans)

    docs_with_spans = join_on_document_keys(
        select_corpus_columns(docs), seen_spans(docs, min_words, group_bytes)
    )
    return docs_with_spans.select(
        "doc_id", remove_spans("text", "spans").alias("cut")
    ).selectExpr(
        "doc_id", "cut.n_words", "cut.n_removed", "CAST(cut.kept AS string) AS text"
    )


@stores_result
def seen_spans(
    docs: DataFrame, min_words: int = MIN_WORDS, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``row_key`` and byte ``spans`` to remove for documents with duplicates.

    Each task builds the subtrees for about ``group_bytes`` of suffixes.
    """
    spark = docs.sparkSession
    passages = _get_candidate_passages(docs, min_words)
    # Identical passages have identical suffixes, so only the first occurrence needs to be indexed.
    originals = passages.where("doc_id = first_id").drop("first_id")
    exact_duplicate_spans = passages.where("doc_id > first_id").selectExpr(
        "doc_id", "row_key", "shiftleft(start, 32) + start + length(passage) AS span"
    )

    expansion_factor = min_words + _SUFFIX_OVERHEAD / _TYPICAL_WORD_BYTES
    n_groups = shard_count(
        spark, expansion_factor * total_bytes(originals, "passage"), group_bytes
    )
    oversized = spark.sparkContext.broadcast(
        find_oversized_prefixes(originals, min_words, group_bytes // 4)
    )
    repeated_spans = map_shards(
        originals,
        partial(_partition_suffixes, min_words, oversized, n_groups),
        n_groups,
        partial(_find_duplicate_spans, min_words),
        "doc_id long, row_key long, span long",
    )
    return group_spans_by_document(repeated_spans.union(exact_duplicate_spans))


def find_oversized_prefixes(
    passages: DataFrame, min_words: int, max_bytes: int
) -> OversizedPrefixes:
    """Find prefixes whose subtrees exceed ``max_bytes``, doubling the prefix length from one word.

    For each length, the number of prefixes returned is less than total suffix size / ``max_bytes``.
    """
    oversized: OversizedPrefixes = {}
    length = 1
    while length not in oversized:
        compute_sizes = partial(
            _compute_prefix_sizes, min_words, dict(oversized), length
        )
        oversized_table = (
            passages.mapInArrow(
                compute_sizes, "prefix long, bytes_sum long, doc_id_min long"
            )
            .groupBy("prefix")
            .agg(
                F.sum("bytes_sum").alias("bytes"), F.min("doc_id_min").alias("first_id")
            )
            .where(col("bytes") > max_bytes)
            .toArrow()
        )
        prefixes = column_to_numpy(oversized_table, "prefix").view(np.uint64)
        oversized[length] = (
            np.sort(prefixes),
            column_to_numpy(oversized_table, "first_id")[np.argsort(prefixes)],
        )
        if len(oversized_table):
            length = min(2 * length, min_words)
    return oversized


def find_full_depth_nodes(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix tree level by level to full depth, given one row of symbols per suffix.

    Each level splits a node's suffixes by their next symbol. A branch with a single suffix is a
    leaf and is not expanded further. Returns the indices of the suffixes under an internal node at
    the last level, and their node ids.
    """
    suffix_indices = np.arange(len(suffixes))
    node_ids = np.zeros(len(suffixes), np.int64)
    for symbols in suffixes.T:
        node_ids = pd.factorize(node_ids * suffixes.size + symbols[suffix_indices])[0]
        is_internal = np.bincount(node_ids)[node_ids] > 1
        suffix_indices = suffix_indices[is_internal]
        node_ids = node_ids[is_internal]
    return suffix_indices, node_ids


@stores_result
def _get_candidate_passages(docs: DataFrame, min_words: int) -> DataFrame:
    """Return candidate duplicates with ``first_id``, the minimum doc_id of identical passages."""
    passages = suspect_passages(
        select_corpus_columns(docs).where(col("doc_id").isNotNull()),
        partial(_iter_anchors, min_words),
        bytes_per_anchor=_TYPICAL_WORD_BYTES * (min_words + 3) / 4,
    )
    first_ids = passages.groupBy("passage").agg(F.min("doc_id").alias("first_id"))
    return passages.join(stored(first_ids), "passage")


class _Suffixes:
    """Suffixes of a passage batch with at least ``width`` words, truncated to that length."""

    def __init__(self, batch: pa.RecordBatch, width: int) -> None:
        self.texts = TextBuffer.of(batch["passage"])
        self.words = self.texts.words()
        self.word_hashes = self.texts.hashes(self.words.starts, self.words.stops)
        self.rows, self.firsts = self.words.windows(width)
        self.lasts = self.firsts + width - 1
        self.lengths = self.words.stops[self.lasts] - self.words.starts[self.firsts]
        self.doc_ids = column_to_numpy(batch, "doc_id")[self.rows]

    def prefixes(self, suffix_indices: np.ndarray, length: int) -> np.ndarray:
        first_words = self.firsts[suffix_indices]
        return combine_hashes(
            [self.word_hashes[first_words + offset] for offset in range(length)]
        )

    def subtrees(self, oversized: OversizedPrefixes) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's shortest non-oversized prefix, and the indices of those with none."""
        prefixes = np.zeros(len(self.rows), np.uint64)
        unassigned = np.arange(len(self.rows))
        for length, (oversized_hashes, _) in oversized.items():
            prefixes[unassigned] = hashes = self.prefixes(unassigned, length)
            unassigned = unassigned[
                np.searchsorted(oversized_hashes, hashes)
                < np.searchsorted(oversized_hashes, hashes, "right")
            ]
        return prefixes, unassigned


def _iter_anchors(width: int, texts: TextBuffer) -> Iterator[Anchors]:
    words = texts.words()
    anchor_width = (width + 1) // 2
    hashes = window_hashes(texts.hashes(words.starts, words.stops), anchor_width)
    rows, first_words = words.windows(width)
    anchors = sliding_argmin(hashes, width - anchor_width + 1)[first_words]
    runs = run_bounds(anchors)
    starts = words.starts[first_words[runs[:-1]]]
    stops = words.stops[first_words[runs[1:] - 1] + width - 1]
    yield Anchors(hashes[anchors[runs[:-1]]], rows[runs[:-1]], starts, stops)


def _compute_prefix_sizes(
    width: int,
    oversized: OversizedPrefixes,
    length: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def get_suffix_sizes(batch: pa.RecordBatch) -> pa.Table:
        suffixes = _Suffixes(batch, width)
        _, unassigned = suffixes.subtrees(oversized)
        return pa.table(
            {
                "prefix": suffixes.prefixes(unassigned, length).view(np.int64),
                "bytes": suffixes.lengths[unassigned] + _SUFFIX_OVERHEAD,
                "doc_id": suffixes.doc_ids[unassigned],
            }
        )

    for table in coalesce_tables(
        map(get_suffix_sizes, split_batches(batches, "passage"))
    ):
        by_prefix = table.group_by("prefix", use_threads=False)
        yield from by_prefix.aggregate(
            [("bytes", "sum"), ("doc_id", "min")]
        ).to_batches()


def _partition_suffixes(
    width: int, oversized: Broadcast, n_groups: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.Table]:
    for batch in split_batches(batches, "passage"):
        suffixes = _Suffixes(batch, width)
        texts = suffixes.texts
        words = suffixes.words
        rows = suffixes.rows
        row_keys = column_to_numpy(batch, "row_key")[rows]
        first_ids = suffixes.doc_ids.copy()
        starts = (
            column_to_numpy(batch, "start")[rows]
            + words.starts[suffixes.firsts]
            - texts.bounds[rows]
        )

        # A subtree still oversized at full depth is a single node whose minimum doc_id is known
        # from the sizing pass. Attach that id to its suffixes and salt their keys to avoid skew.
        prefixes, skewed = suffixes.subtrees(oversized.value)
        if len(skewed):
            oversized_hashes, min_doc_ids = oversized.value[width]
            first_ids[skewed] = min_doc_ids[
                np.searchsorted(oversized_hashes, prefixes[skewed])
            ]
            prefixes[skewed] = combine_hashes([row_keys[skewed], skewed])

        normalized = texts.single_spaced(words)
        normalized_words = normalized.words()
        for chunk in slices_by_weight(suffixes.lengths, 8 * MAX_BATCH_BYTES):
            first_words = suffixes.firsts[chunk]
            last_words = suffixes.lasts[chunk]
            yield pa.table(
                {
                    "shard": assign_shards(prefixes[chunk], n_groups),
                    "words": normalized.cut(
                        normalized_words.starts[first_words],
                        normalized_words.stops[last_words],
                    ),
                    "doc_id": suffixes.doc_ids[chunk],
                    "first_id": first_ids[chunk],
                    "row_key": row_keys[chunk],
                    "start": starts[chunk].astype(np.int32),
                    "length": suffixes.lengths[chunk].astype(np.int32),
                }
            )


def _find_duplicate_spans(width: int, _: int, records: pa.Table) -> pa.Table:
    symbols = pc.list_flatten(
        pc.split_pattern(records["words"], b" ")
    ).dictionary_encode()
    suffix_indices, node_ids = find_full_depth_nodes(
        symbols.combine_chunks().indices.to_numpy().reshape(-1, width)
    )

    first_ids = column_to_numpy(records, "first_id").copy()
    first_id_by_node = np.full(len(records), np.iinfo(np.int64).max)
    np.minimum.at(first_id_by_node, node_ids, first_ids[suffix_indices])
    first_ids[suffix_indices] = first_id_by_node[node_ids]

    duplicates = records.drop_columns("words").filter(
        first_ids < column_to_numpy(records, "doc_id")
    )
    spans = encode_spans(
        column_to_numpy(duplicates, "start"),
        column_to_numpy(duplicates, "start") + column_to_numpy(duplicates, "length"),
    )
    return duplicates.select(["doc_id", "row_key"]).append_column(
        "span", pa.array(spans)
    )


def _remove_word_spans(column: pa.Array, spans: pa.Array) -> dict:
    texts = TextBuffer.of(column)
    rows, starts, stops = merge_text_spans(texts, spans)
    words = texts.words()
    words_per_span = np.searchsorted(words.starts, stops) - np.searchsorted(
        words.starts, starts
    )
    return {
        "n_words": np.diff(words.bounds),
        "n_removed": np.bincount(rows, words_per_span, len(column)).astype(np.int64),
        "kept": remove_masked_bytes(
            texts, build_span_mask(texts, starts, stops)
        ).to_arrow(),
    }
