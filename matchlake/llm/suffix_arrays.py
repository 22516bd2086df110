"""Exact substring deduplication: remove long duplicate byte strings using leveled suffix arrays.

Only suffixes that start at an anchor are indexed, about one in 130 for 400-byte windows.
Identical windows have their anchors at the same offset, so no duplicate is missed, and matches are
verified byte for byte. The index is sharded by anchor hash, and each shard is a
``SuffixArrayLevels``, so Spark shuffles an entry once however many batches and merges follow.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import partial, reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    when,
)

from matchlake.llm.arrays import (
    GOLDEN_GAMMA,
    merge_spans,
    mix64,
    column_to_numpy,
    find_duplicate_hashes,
    slices_by_weight,
    sliding_argmin,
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
from matchlake.llm.shards import shard_count
from matchlake.llm.steps import (
    join_on_document_keys,
    select_corpus_columns,
    replace_document_text,
    stored,
    stores_result,
    whole,
)
from matchlake.llm.suffix_levels import SuffixArrayLevels
from matchlake.llm.texts import (
    MAX_BATCH_BYTES,
    TextBuffer,
    apply_in_batches,
    split_batches,
)

MIN_BYTES = 400
N_BATCHES = 8
ENTRIES_PER_SHARD = 25_000

_BLOCK_BYTES = 2**16
_SPLIT_FACTOR = 4
_SPAN_SCHEMA = "doc_id long, row_key long, span long"
_ENTRY_SCHEMA = (
    "doc_id long, row_key long, start long, stop long, lead long, fragment binary"
)


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, passage_words: int | None = None
) -> DataFrame:
    """Remove duplicate substrings from each document and report what was removed.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the remaining bytes in ``kept``.

    A byte is removed if it lies in a substring of ``min_bytes`` that also occurs elsewhere in the
    input, in the same document or another. All occurrences are removed, including the first and
    those in duplicate rows. Ids do not affect matching. Null text yields zero counts and no bytes.

    A duplicate passage of short words may fall below ``min_bytes`` and be retained. To report these
    too, ``passage_words`` adds ``n_passage_bytes``: the bytes in duplicate spans of at least that
    many words or ``min_bytes`` bytes, found as in ``strip_repeats``. This requires a second index.
    """

    @arrow_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def remove_spans(column: pa.Array, spans: pa.Array) -> pa.Array:
        return apply_in_batches(_remove_span_bytes, column, spans)

    @arrow_udf("n_passage_bytes long")
    def count_passage_bytes(column: pa.Array, spans: pa.Array) -> pa.Array:
        return apply_in_batches(
            partial(_count_long_span_bytes, min_bytes, passage_words), column, spans
        )

    docs_with_spans = join_on_document_keys(
        select_corpus_columns(docs), repeated_spans(docs, min_bytes)
    )
    result_columns = {"cut": remove_spans("text", "spans")}
    if passage_words:
        passage_spans = repeated_spans(
            docs, _min_passage_bytes(min_bytes, passage_words)
        )
        docs_with_spans = join_on_document_keys(
            docs_with_spans, passage_spans.withColumnRenamed("spans", "shorter")
        )
        result_columns["passages"] = count_passage_bytes("text", "shorter")
    return docs_with_spans.withColumns(result_columns).select(
        "doc_id", *[f"{name}.*" for name in result_columns]
    )


def _min_passage_bytes(min_bytes: int, min_words: int | None) -> int:
    return min(min_bytes, 2 * min_words - 1) if min_words else min_bytes


def strip_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, min_words: int | None = None
) -> DataFrame:
    """Return ``docs`` without the spans ``remove_repeats`` removes or any characters they split.

    With ``min_words``, duplicate passages of that many words are also removed, regardless of byte
    length. The index then uses the shortest possible length of such a passage, and a merged span
    is removed only if it has at least ``min_bytes`` bytes or ``min_words`` whole words.

    Documents left with no words are dropped. Documents with nothing to remove are unchanged.
    """

    @arrow_udf("kept binary")
    def remove_spans(column: pa.Array, spans: pa.Array) -> pa.Array:
        return apply_in_batches(
            partial(_remove_span_characters, min_bytes, min_words), column, spans
        )

    min_match_bytes = _min_passage_bytes(min_bytes, min_words)
    has_duplicates = col("spans").isNotNull()
    deduped_text = remove_spans.asNondeterministic()(
        when(has_duplicates, col("doc.text")), "spans"
    )["kept"]
    docs_with_spans = join_on_document_keys(
        whole(docs), repeated_spans(docs, min_match_bytes)
    )
    deduped_docs = docs_with_spans.withColumn("kept", deduped_text.cast("string"))
    is_modified = has_duplicates & (octet_length("kept") < octet_length("doc.text"))
    deduped_docs = deduped_docs.filter(~is_modified | col("kept").rlike(r"\S"))
    return replace_document_text(
        deduped_docs, when(is_modified, col("kept")).otherwise(col("doc.text"))
    )


@stores_result
def repeated_spans(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    n_batches: int = N_BATCHES,
    shard_entries: int = ENTRIES_PER_SHARD,
) -> DataFrame:
    """Return ``doc_id``, ``row_key`` and the duplicate byte ``spans`` of documents that have any.

    The corpus is indexed in ``n_batches`` batches. Since all of it is available up front, only
    candidate duplicate passages are indexed. The result is independent of batching and shard size.
    """
    passages = suspect_passages(
        select_corpus_columns(docs),
        lambda texts: (anchors for anchors, _ in _iter_anchors(texts, min_bytes)),
        bytes_per_anchor=_count_anchor_offsets(min_bytes) / 2,
    )
    entries = _build_entries(passages, min_bytes).withColumn(
        "batch", pmod("row_key", n_batches)
    )
    return _find_duplicate_spans(entries, min_bytes, shard_entries)


@dataclass(frozen=True)
class SuffixIndex:
    """An incremental suffix index. ``levels`` maps each level's batch count to its table.

    The tables last only as long as the Spark application. To resume in another application, save
    them and pass them back in.
    """

    min_bytes: int = MIN_BYTES
    levels: Mapping[int, DataFrame] = field(default_factory=dict)

    def add(self, docs: DataFrame) -> tuple[Self, DataFrame]:
        """Return the index with a batch added, and its duplicate spans in old and new documents."""
        passages = select_corpus_columns(docs).selectExpr(
            "doc_id", "row_key", "0L AS start", "text AS passage"
        )
        batch = _build_entries(passages, self.min_bytes)
        candidates = [
            level.join(batch.select("core"), "core", "left_semi").withColumn(
                "batch", lit(-size)
            )
            for size, level in self.levels.items()
        ]
        entries = reduce(
            DataFrame.unionByName, candidates, batch.withColumn("batch", lit(0))
        )
        spans = stored(
            _find_duplicate_spans(stored(entries), self.min_bytes, ENTRIES_PER_SHARD)
        )

        levels, level, size = dict(self.levels), batch.filter("fragment IS NOT NULL"), 1
        while size in levels:
            level, size = levels.pop(size).unionByName(level), 2 * size
        levels[size] = stored(
            level.orderBy("core", expr("substring(fragment, lead + 1)"))
        )
        return replace(self, levels=levels), spans


def _count_anchor_offsets(min_bytes: int) -> int:
    """Return the number of possible anchor offsets in a window, a power of ``_SPLIT_FACTOR``."""
    n_offsets = 1
    while n_offsets * _SPLIT_FACTOR <= 0.75 * min_bytes:
        n_offsets *= _SPLIT_FACTOR
    return n_offsets


def _iter_anchors(
    texts: TextBuffer, min_bytes: int
) -> Iterator[tuple[Anchors, np.ndarray]]:
    """For each block, yield the runs of windows that share an anchor and the anchor positions."""
    n_offsets = _count_anchor_offsets(min_bytes)
    anchor_width = min_bytes - n_offsets + 1
    block_size = min(len(texts.data), _BLOCK_BYTES + min_bytes - 1)
    powers = np.cumprod(np.full(block_size, GOLDEN_GAMMA))
    inverses = np.cumprod(
        np.full(block_size, pow(int(GOLDEN_GAMMA), -1, 2**64), np.uint64)
    )
    text_boundaries = np.concatenate([texts.bounds, texts.bounds - min_bytes + 1])
    for block_start in range(0, len(texts.data) - min_bytes + 1, _BLOCK_BYTES):
        block = texts.data[block_start : block_start + block_size]
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(block * powers[: len(block)], out=sums[1:])
        hashes = (
            (sums[anchor_width:] - sums[:-anchor_width])
            * inverses[: len(sums) - anchor_width]
            * GOLDEN_GAMMA
        )
        min_positions = sliding_argmin(hashes, n_offsets)

        anchor_changes = np.flatnonzero(min_positions[1:] != min_positions[:-1]) + 1
        bounds = np.union1d(
            anchor_changes,
            np.clip(text_boundaries - block_start, 0, len(min_positions)),
        )
        starts = block_start + bounds[:-1]
        stops = block_start + bounds[1:] + min_bytes - 1
        rows = np.searchsorted(texts.bounds, starts, "right") - 1
        in_bounds = stops <= texts.bounds[rows + 1]
        positions = min_positions[bounds[:-1][in_bounds]]
        anchors = Anchors(
            mix64(hashes[positions]),
            rows[in_bounds],
            starts[in_bounds],
            stops[in_bounds],
        )
        yield anchors, block_start + positions


def _build_entries(passages: DataFrame, min_bytes: int) -> DataFrame:
    """Build an entry per run of windows with one anchor. Null fragments mark known duplicates."""
    entries = passages.mapInArrow(partial(_extract_entries, min_bytes), _ENTRY_SCHEMA)
    return stored(
        entries.withColumn(
            "core", _hash_suffix_prefix(min_bytes, _count_anchor_offsets(min_bytes))
        )
    )


def _hash_suffix_prefix(min_bytes: int, n_offsets: int) -> Column:
    """Hash the leading bytes of an entry's suffix, which all windows in the entry contain."""
    return expr(f"xxhash64(substring(fragment, lead + 1, {min_bytes - n_offsets + 1}))")


def _extract_entries(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "passage"):
        texts = TextBuffer.of(batch["passage"])
        offset_deltas = column_to_numpy(batch, "start") - texts.bounds[:-1]
        for (_, rows, starts, stops), positions in _iter_anchors(texts, min_bytes):
            for part in slices_by_weight(stops - starts, 8 * MAX_BATCH_BYTES):
                # Periodic text has an anchor every few bytes, but only a few distinct fragments.
                fragments = texts.cut(starts[part], stops[part])
                is_duplicate, is_extra_copy = find_duplicate_hashes(
                    mix64(fragments.dictionary_encode().indices.to_numpy())
                )
                runs = rows[part], starts[part], stops[part]
                duplicate_spans = merge_spans(
                    *(column[is_duplicate] for column in runs)
                )
                distinct_runs = (column[~is_extra_copy] for column in runs)
                row, start, stop = map(
                    np.concatenate, zip(distinct_runs, duplicate_spans)
                )
                nulls = [None] * len(duplicate_spans[0])
                fragment_indices = pa.array(
                    [*np.flatnonzero(~is_extra_copy), *nulls], pa.int64()
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(row),
                        "row_key": batch["row_key"].take(row),
                        "start": start + offset_deltas[row],
                        "stop": stop + offset_deltas[row],
                        "lead": pa.array(positions[part] - starts[part]).take(
                            fragment_indices
                        ),
                        "fragment": fragments.take(fragment_indices),
                    }
                )


def _find_duplicate_spans(
    entries: DataFrame, min_bytes: int, shard_entries: int
) -> DataFrame:
    """Find duplicate spans per document. A negative ``batch`` encodes an existing level's size."""
    indexed = entries.filter("fragment IS NOT NULL")
    n_shards = shard_count(entries.sparkSession, indexed.count(), shard_entries)
    indexed, duplicate_dfs = _reduce_key_skew(
        indexed, min_bytes, max(1, shard_entries // 4)
    )
    matched_spans = indexed.repartitionById(
        n_shards, pmod("core", n_shards).cast("int")
    ).mapInArrow(partial(_find_duplicates_in_shard, min_bytes), _SPAN_SCHEMA)
    known_duplicates = reduce(
        DataFrame.unionByName, duplicate_dfs, entries.filter("fragment IS NULL")
    )
    known_duplicates = known_duplicates.selectExpr(
        "doc_id", "row_key", "shiftleft(start, 32) + stop AS span"
    )
    return group_spans_by_document(matched_spans.union(known_duplicates))


def _reduce_key_skew(
    entries: DataFrame, min_bytes: int, limit: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return entries with at most ``limit`` per ``core`` key, and DataFrames of exact duplicates.

    Entries with a hot key are deduplicated by fragment, then split by the anchor's offset within
    their windows. The resulting keys hash a longer prefix and are more selective. After the last
    split a key covers a whole window, so no two distinct entries share one.
    """
    unskewed_dfs = []
    duplicate_dfs = []
    n_offsets = _count_anchor_offsets(min_bytes)
    while n_offsets:
        hot_keys = stored(entries.groupBy("core").count().filter(col("count") > limit))
        if hot_keys.isEmpty():
            break
        unskewed_dfs.append(entries.join(hot_keys, "core", "left_anti"))
        entries = entries.join(hot_keys, "core", "left_semi")
        first_entry = expr(
            "min(struct(batch, doc_id, row_key, start, stop, core)) AS first"
        )
        distinct_entries = stored(
            entries.groupBy("fragment", "lead").agg(first_entry, count("*").alias("n"))
        )
        duplicate_dfs.append(
            entries.join(
                distinct_entries.filter("n > 1"), ["fragment", "lead"], "left_semi"
            )
        )
        entries = distinct_entries.select("fragment", "lead", "first.*")
        n_offsets = n_offsets // _SPLIT_FACTOR
        if n_offsets:
            entries = _split(entries, min_bytes, n_offsets)
    return reduce(DataFrame.unionByName, unskewed_dfs, entries), duplicate_dfs


def _split(entries: DataFrame, min_bytes: int, n_offsets: int) -> DataFrame:
    """Split entries into groups of ``n_offsets`` anchor offsets, moving suffixes back to match."""
    parts = entries.withColumn(
        "shift", explode(lit([n_offsets * part for part in range(_SPLIT_FACTOR)]))
    )
    parts = parts.selectExpr(
        "*",
        f"greatest(lead - shift - {n_offsets - 1}, 0) AS low",
        f"least(lead - shift + {min_bytes}, stop - start) AS high",
    )
    parts = parts.filter(f"high - low >= {min_bytes}").selectExpr(
        *("batch", "doc_id", "row_key", "start + low AS start", "start + high AS stop"),
        *(
            "lead - shift - low AS lead",
            "substring(fragment, low + 1, high - low) AS fragment",
        ),
    )
    return parts.withColumn("core", _hash_suffix_prefix(min_bytes, n_offsets))


def _find_duplicates_in_shard(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    entries = pa.concat_batches(batches)
    index = SuffixArrayLevels(
        column_to_numpy(entries, "fragment"),
        column_to_numpy(entries, "lead"),
        min_bytes,
    )
    batch_ids = column_to_numpy(entries, "batch")
    for batch_id in np.unique(batch_ids).tolist():
        if batch_id < 0:
            index.restore(-batch_id, np.flatnonzero(batch_ids == batch_id))
        else:
            index.add(np.flatnonzero(batch_ids == batch_id))
    matched, starts, stops = index.matches()
    fragment_starts = column_to_numpy(entries, "start")[matched]
    spans = pa.array(encode_spans(fragment_starts + starts, fragment_starts + stops))
    yield entries.select(["doc_id", "row_key"]).take(matched).append_column(
        "span", spans
    )


def _remove_span_bytes(column: pa.Array, spans: pa.Array) -> dict:
    texts = TextBuffer.of(column)
    rows, starts, stops = merge_text_spans(texts, spans)
    deduped_texts = remove_masked_bytes(texts, build_span_mask(texts, starts, stops))
    return {
        "n_bytes": np.diff(texts.bounds),
        "n_removed": np.diff(texts.bounds - deduped_texts.bounds),
        "n_spans": np.bincount(rows, minlength=len(column)),
        "kept": deduped_texts.to_arrow(),
    }


def _find_long_spans(
    texts: TextBuffer, spans: pa.Array, min_bytes: int, min_words: int | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the merged spans with at least ``min_bytes`` bytes or ``min_words`` whole words."""
    rows, starts, stops = merge_text_spans(texts, spans)
    if not min_words:
        return rows, starts, stops
    words = texts.words()
    n_words = words.stops.searchsorted(stops, "right") - words.starts.searchsorted(
        starts
    )
    is_long = (stops - starts >= min_bytes) | (n_words >= min_words)
    return rows[is_long], starts[is_long], stops[is_long]


def _count_long_span_bytes(
    min_bytes: int, min_words: int, column: pa.Array, spans: pa.Array
) -> dict:
    rows, starts, stops = _find_long_spans(
        TextBuffer.of(column), spans, min_bytes, min_words
    )
    return {
        "n_passage_bytes": np.bincount(rows, stops - starts, len(column)).astype(
            np.int64
        )
    }


def _remove_span_characters(
    min_bytes: int, min_words: int | None, column: pa.Array, spans: pa.Array
) -> dict:
    texts = TextBuffer.of(column)
    _, starts, stops = _find_long_spans(texts, spans, min_bytes, min_words)
    mask = build_span_mask(texts, starts, stops)
    is_continuation = texts.continuation_bytes()[1:]
    for _ in range(3):
        mask[1:] |= mask[:-1] & is_continuation
        mask[:-1] |= mask[1:] & is_continuation
    return {"kept": remove_masked_bytes(texts, mask).to_arrow()}
