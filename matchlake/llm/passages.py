"""Prefilter a corpus to candidate duplicate passages, and remove byte spans from texts.

Most of a corpus is unique, and shuffling all its suffixes would cost many times its size.
Each window of text has an *anchor* (minimizer): its substring with the minimum hash. Identical
windows have the same anchor, and adjacent windows usually share one (Schleimer, Wilkerson and
Aiken, "Winnowing", SIGMOD 2003). A window with a unique anchor cannot be a duplicate, so it is
filtered out at the cost of a few bytes, with no false negatives.

A span within a text is encoded as a single integer: ``start * 2**32 + stop``.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from matchlake.llm.arrays import (
    lengths_to_bounds,
    merge_spans,
    column_to_numpy,
    run_bounds,
)
from matchlake.llm.shards import keep_duplicate_records, shard_count
from matchlake.llm.steps import stored, stores_result, total_bytes
from matchlake.llm.texts import TextBuffer, split_batches

_ANCHORS_PER_SHARD = 1_500_000
_ANCHOR_SCHEMA = "hash long, row_key long, start int, length int"


class Anchors(NamedTuple):
    """The anchor hash, row index and byte range of each run of windows that share an anchor."""

    hashes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    stops: np.ndarray


@stores_result
def suspect_passages(
    texts: DataFrame,
    find_anchors: Callable[[TextBuffer], Iterable[Anchors]],
    bytes_per_anchor: float,
) -> DataFrame:
    """Find the maximal passages covered by windows whose anchor occurs more than once.

    ``texts`` is the output of ``select_corpus_columns``.
    Returns ``doc_id``, ``row_key``, the ``start`` byte offset and the ``passage`` bytes.
    """
    estimated_anchors = total_bytes(texts) / bytes_per_anchor
    n_shards = shard_count(texts.sparkSession, estimated_anchors, _ANCHORS_PER_SHARD)
    anchors = keep_duplicate_records(
        texts, partial(_build_anchor_records, find_anchors), n_shards, _ANCHOR_SCHEMA
    )
    spans = expr("collect_set(shiftleft(bigint(start), 32) + start + length) AS spans")
    candidate_spans = stored(anchors.groupBy("row_key").agg(spans))
    schema = "doc_id long, row_key long, start long, passage binary"
    return texts.join(candidate_spans, "row_key").mapInArrow(_extract_passages, schema)


def group_spans_by_document(spans: DataFrame) -> DataFrame:
    """Aggregate distinct ``span`` values into sorted ``spans`` per ``doc_id`` and ``row_key``."""
    return spans.groupBy("doc_id", "row_key").agg(
        expr("sort_array(collect_set(span)) AS spans")
    )


def encode_spans(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Encode each (start, stop) pair as a single 64-bit integer."""
    return starts.astype(np.int64) << 32 | stops


def merge_text_spans(
    texts: TextBuffer, span_lists: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each text's spans and return their row indices, starts and stops in ``texts.data``."""
    rows = pc.list_parent_indices(span_lists).to_numpy()
    spans = span_lists.flatten().to_numpy()
    rows, starts, stops = merge_spans(rows, spans >> 32, spans & (2**32 - 1))
    text_starts = texts.bounds[rows]
    text_stops = texts.bounds[rows + 1]
    return (
        rows,
        np.minimum(text_starts + starts, text_stops),
        np.minimum(text_starts + stops, text_stops),
    )


def build_span_mask(
    texts: TextBuffer, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the bytes in the given spans, which must be sorted and disjoint."""
    lengths = np.diff(
        np.column_stack([starts, stops]).ravel(), prepend=0, append=len(texts.data)
    )
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def remove_masked_bytes(texts: TextBuffer, mask: np.ndarray) -> TextBuffer:
    """Return the texts with the masked bytes removed."""
    return TextBuffer(
        texts.data[~mask], lengths_to_bounds(np.diff(texts.bounds) - texts.count(mask))
    )


def _build_anchor_records(
    find_anchors: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.Table]:
    for batch in split_batches(batches):
        texts = TextBuffer.of(batch["text"])
        for hashes, rows, starts, stops in find_anchors(texts):
            # Periodic text repeats one anchor many times. Merge all but the first into one record.
            bounds = run_bounds(hashes, rows)
            is_boundary = np.zeros(len(hashes) + 1, bool)
            is_boundary[bounds] = is_boundary[bounds[:-1] + 1] = True
            first_indices = np.flatnonzero(is_boundary[:-1])
            last_indices = np.flatnonzero(is_boundary[1:])
            yield pa.table(
                {
                    "hash": hashes[first_indices].view(np.int64),
                    "row_key": column_to_numpy(batch, "row_key")[rows[first_indices]],
                    "start": (starts - texts.bounds[rows])[first_indices].astype(
                        np.int32
                    ),
                    "length": (stops[last_indices] - starts[first_indices]).astype(
                        np.int32
                    ),
                }
            )


def _extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        texts = TextBuffer.of(batch["text"])
        rows, starts, stops = merge_text_spans(texts, batch["spans"])
        passages = batch.select(["doc_id", "row_key"]).take(rows)
        passages = passages.append_column(
            "start", pa.array(starts - texts.bounds[rows])
        )
        yield passages.append_column("passage", texts.cut(starts, stops))
