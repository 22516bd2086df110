"""Detect documents that contain exact or near-duplicate copies of benchmark items.

An item has leaked into a document if an item-sized window of the document is within the edit
distance limit. Both texts are normalized to lowercase letters and digits, with each run of other
characters collapsed to a single space.

A CGK hash over hundreds of characters would rarely match after edits, so windows are hashed in
segments. Documents are split into consecutive segments, items are indexed at every offset, and any
segment that collides with an item makes the surrounding item-sized window a candidate. Hash
functions are added until recall on simulated leaks reaches the target. Candidates are verified with
the exact edit distance, so every reported match is within the limit.
"""

import warnings
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    sort_array,
)
from pyspark.sql.types import StructType

from matchlake.llm.arrays import (
    HashFilter,
    lengths_to_bounds,
    merge_spans,
    positions_in_rows,
    concat_ranges,
)
from matchlake.llm.edit_distance import (
    SPARE_BITS,
    CgkHash,
    bounded_edit_distance,
    symbol_columns,
)
from matchlake.llm.steps import (
    join_on_document_keys,
    select_corpus_columns,
    stored,
    stores_result,
    exclude_documents,
)
from matchlake.llm.texts import normalize_texts, split_batches, decode_strings
from matchlake.sources.literals import create_empty_df

# Maps minimum item length to segment width. At any alignment, a copy of an item covers at least one
# full segment, and several when segments are wide and therefore more sensitive to edits.
_SEGMENT_WIDTHS = {15: 8, 31: 16, 127: 32}
_SAMPLED_POSITIONS = 18
_SIMULATED_LEAKS = 1_000
_LEAK_SCHEMA = "doc_id long, row_key long, item_id long, distance long"

MIN_ITEM_CHARS = min(_SEGMENT_WIDTHS)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match threshold, recall target and resource limits for leak detection."""

    max_edit_rate: float = 0.15
    """Maximum edit distance between a window and an item, as a fraction of the item's length."""
    target_recall: float = 0.95
    """Target recall for leaks at the maximum edit rate. Closer matches have higher recall, and
    exact matches are always found."""
    max_repetitions: int = 100
    """Maximum number of hash functions. A warning is issued if the target recall is not reached."""
    block_chars: int = 200_000
    """Benchmark characters to index per block, using up to 24 bytes per character per hash
    function. Each block is broadcast for one pass over the corpus."""


class _BenchmarkItem(NamedTuple):
    item_id: int | None
    points: np.ndarray


@stores_result
def find_leaks(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``row_key``, ``item_id`` and ``distance`` for each document-item match.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Items that are null or shorter than
    ``MIN_ITEM_CHARS`` are skipped because they would match by chance. The corpus is not shuffled.
    """
    rows = benchmark.select(col("item_id").cast("long"), "text").toLocalIterator()
    block_leaks = [
        _search_block(docs, block, search)
        for block in _iter_item_blocks(rows, search.block_chars)
    ]
    empty_df = create_empty_df(docs.sparkSession, StructType.fromDDL(_LEAK_SCHEMA))
    leaks = reduce(DataFrame.union, block_leaks, empty_df)
    return leaks.groupBy("doc_id", "row_key", "item_id").agg(
        F.min("distance").alias("distance")
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Summarize benchmark contamination for each document.

    Returns ``doc_id``, ``contaminated``, ``n_items``, ``item_ids`` and ``min_distance``. Clean
    documents, including all with null or empty text, have no items and a null distance.
    """
    leaks_by_doc = find_leaks(docs, benchmark, search).groupBy("doc_id", "row_key")
    leak_summary = leaks_by_doc.agg(
        count("*").alias("n_items"),
        sort_array(collect_list("item_id")).alias("item_ids"),
        F.min("distance").alias("min_distance"),
    )
    return join_on_document_keys(select_corpus_columns(docs), leak_summary).select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        coalesce("item_ids", array()).alias("item_ids"),
        "min_distance",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return the documents that contain no benchmark items."""
    return exclude_documents(docs, find_leaks(docs, benchmark, search))


def _iter_item_blocks(
    rows: Iterable[Row], block_chars: int
) -> Iterator[list[_BenchmarkItem]]:
    block, size = [], 0
    for item_id, text in rows:
        code_points = normalize_texts([text or ""], str.isalnum)[0][1:-1]
        if len(code_points) >= MIN_ITEM_CHARS:
            block.append(_BenchmarkItem(item_id, code_points))
            size += len(code_points)
        if size >= block_chars or len(block) == SPARE_BITS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _search_block(
    docs: DataFrame, items: Sequence[_BenchmarkItem], search: LeakSearchConfig
) -> DataFrame:
    items_by_width = defaultdict(dict)
    for item_index, (_, code_points) in enumerate(items):
        width = max(
            width
            for min_length, width in _SEGMENT_WIDTHS.items()
            if min_length <= len(code_points)
        )
        items_by_width[width][item_index] = code_points
    tables = {
        width: list(_build_hash_tables(texts, width, search))
        for width, texts in items_by_width.items()
    }
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        (
            [
                (item_id, _decode_code_points(code_points))
                for item_id, code_points in items
            ],
            tables,
        )
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _scan(batches, *broadcast_index.value, search.max_edit_rate)

    leaks = stored(select_corpus_columns(docs).mapInArrow(scan_partition, _LEAK_SCHEMA))
    broadcast_index.unpersist()
    return leaks


def _build_hash_tables(
    items: dict[int, np.ndarray], width: int, search: LeakSearchConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield CGK hash function tables and sorted item hashes until the target recall is reached.

    The spare low bits of each hash store its item index.
    """
    rng = np.random.default_rng(width)
    item_indices = np.array(list(items), np.uint64)
    texts = list(items.values())
    segment_rows, _, segments = _extract_segments(
        *_concat_texts(texts), width, stride=1
    )

    sampled_rows = rng.integers(len(texts), size=_SIMULATED_LEAKS)
    leaks = [
        _simulate_leak(texts[row], width, search.max_edit_rate, rng)
        for row in sampled_rows
    ]
    leak_rows, _, leak_segments = _extract_segments(
        *_concat_texts(leaks), width, stride=width
    )
    detected = np.zeros(len(leaks), bool)
    for _ in range(search.max_repetitions):
        hasher = CgkHash.draw(width, _SAMPLED_POSITIONS, rng)
        entries = np.unique(hasher.of(segments) | item_indices[segment_rows])
        yield hasher.table, entries
        detected[
            leak_rows[
                np.isin(
                    hasher.of(leak_segments) | item_indices[sampled_rows[leak_rows]],
                    entries,
                )
            ]
        ] = True
        if detected.mean() >= search.target_recall:
            return
    warnings.warn(
        f"Only {detected.mean():.0%} of leaks at the edit limit are found", stacklevel=2
    )


def _simulate_leak(
    item: np.ndarray, width: int, edit_rate: float, rng: np.random.Generator
) -> np.ndarray:
    """Apply the maximum allowed number of random edits to an item and pad it to a random offset."""
    text = item.tolist()
    positions = rng.choice(len(item), int(edit_rate * len(item)), replace=False)
    edit_types = rng.integers(3, size=len(positions))
    symbols = rng.choice(item, len(positions)).tolist()
    for pos, edit_type, symbol in zip(
        sorted(positions, reverse=True), edit_types, symbols
    ):
        text[pos : pos + 1] = ([], [symbol], [symbol, text[pos]])[edit_type]
    return np.array([0] * rng.integers(width) + text + [0] * width, np.uint32)


def _concat_texts(texts: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate(texts), lengths_to_bounds(
        np.array([len(text) for text in texts])
    )


def _decode_code_points(code_points: np.ndarray) -> str:
    return code_points.tobytes().decode("utf-32-le")


def _extract_segments(
    code_points: np.ndarray, bounds: np.ndarray, width: int, stride: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Extract a segment every ``stride`` characters. Return row indices, offsets and symbols."""
    counts = np.maximum((np.diff(bounds) - width) // stride + 1, 0)
    rows = np.repeat(np.arange(len(counts)), counts)
    offsets = positions_in_rows(counts) * stride
    return rows, offsets, symbol_columns(code_points, bounds[rows] + offsets, width)


def _scan(
    batches: Iterator[pa.RecordBatch],
    items: Sequence[tuple[int | None, str]],
    tables: dict[int, list[tuple[np.ndarray, np.ndarray]]],
    edit_rate: float,
) -> Iterator[pa.RecordBatch]:
    lookups = {
        width: [
            (CgkHash(width, cgk_table), entries, HashFilter(entries))
            for cgk_table, entries in hash_tables
        ]
        for width, hash_tables in tables.items()
    }
    max_lengths = np.array(
        [len(text) + int(edit_rate * len(text)) for _, text in items]
    )
    for batch in split_batches(batches, limit=2**19):
        code_points, bounds = normalize_texts(
            decode_strings(batch["text"]), str.isalnum
        )
        rows, item_ids, distances = [], [], []
        for row, item_index, start, stop in _find_candidate_windows(
            code_points, bounds, lookups, max_lengths
        ):
            item_id, text = items[item_index]
            window = _decode_code_points(
                code_points[bounds[row] : bounds[row + 1]][start:stop]
            )
            if (
                distance := bounded_edit_distance(
                    text, window, max_lengths[item_index] - len(text)
                )
            ) is not None:
                rows.append(row)
                item_ids.append(item_id)
                distances.append(distance)
        if rows:
            leaks = batch.select(["doc_id", "row_key"]).take(rows)
            leaks = leaks.append_column("item_id", pa.array(item_ids, pa.int64()))
            yield leaks.append_column("distance", pa.array(distances, pa.int64()))


def _find_candidate_windows(
    code_points: np.ndarray, bounds: np.ndarray, lookups: dict, max_lengths: np.ndarray
) -> Iterator[tuple[int, int, int, int]]:
    """Yield (row, item index, start, stop) for candidate windows around segment hash collisions."""
    for width, hash_tables in lookups.items():
        rows, offsets, segments = _extract_segments(
            code_points, bounds, width, stride=width
        )
        segment_indices, item_indices = [], []
        for hasher, entries, bloom_filter in hash_tables:
            keys = hasher.of(segments)
            candidates = bloom_filter.passing(keys)
            entry_starts = np.searchsorted(entries, keys[candidates])
            is_match = (entries.take(entry_starts, mode="clip") & ~SPARE_BITS) == keys[
                candidates
            ]
            candidates = candidates[is_match]
            entry_starts = entry_starts[is_match]
            counts = (
                np.searchsorted(entries, keys[candidates] | SPARE_BITS, "right")
                - entry_starts
            )
            segment_indices.append(np.repeat(candidates, counts))
            item_indices.append(
                (entries[concat_ranges(entry_starts, counts)] & SPARE_BITS).view(
                    np.int64
                )
            )

        segment_indices = np.concatenate(segment_indices)
        item_indices = np.concatenate(item_indices)
        pair_keys, starts, stops = merge_spans(
            rows[segment_indices] * len(max_lengths) + item_indices,
            np.maximum(offsets[segment_indices] + width - max_lengths[item_indices], 0),
            offsets[segment_indices] + max_lengths[item_indices],
        )
        yield from zip(*np.divmod(pair_keys, len(max_lengths)), starts, stops)
