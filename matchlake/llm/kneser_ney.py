"""An n-gram language model with interpolated modified Kneser-Ney smoothing.

See Chen and Goodman, "An empirical study of smoothing techniques for language modeling" (1998).

Each text is tokenized into ASCII-lowercased words followed by one end token. All n-grams are
counted, with no pruning. Counts are pre-aggregated within tasks and then sharded by key hash, so
neither frequent words nor frequent contexts become hot keys. Only the totals and discount
statistics of each order are collected to the driver.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake import filesystem
from matchlake.llm.arrays import (
    combine_hashes,
    distinct_hashes,
    argsort_hashes,
    column_to_numpy,
    bounds_to_row_indices,
    row_sums,
    run_bounds,
    window_hashes,
)
from matchlake.llm.hash_arrays import ShardedHashTable
from matchlake.llm.shards import (
    coalesce_tables,
    map_shards,
    opened,
    serialize_records,
    shard_count,
    assign_shards,
)
from matchlake.llm.steps import select_corpus_columns, stored, total_bytes
from matchlake.llm.texts import TextBuffer, split_batches
from matchlake.scratch import short_lived, create_temp_folder

ORDER = 3
NGRAMS_PER_SHARD = 1_000_000
ADDITIVE_SMOOTHING = 0.1

# Discounts for counts of 1, 2 and 3+, used when a corpus is too small or uniform to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_END_HASH = 0
_UNKNOWN_ID, _START_ID, _FIRST_WORD_ID = range(3)
_TYPICAL_WORD_BYTES = 6
_BATCH_BYTES = 3 * 2**20


class NgramLevel(NamedTuple):
    """The n-gram counts, context statistics and discounts for one order.

    The highest order stores raw counts; lower orders store continuation counts (the number of
    distinct preceding words). Each context stores its total count and the number of words that
    follow it with a count of 1, 2 and 3+. The empty unigram context is a tuple of those four values.
    """

    grams: ShardedHashTable
    contexts: ShardedHashTable | tuple[int, int, int, int]
    discounts: tuple[float, float, float]


@dataclass(frozen=True)
class NgramModel:
    """A picklable model handle holding table locations and summary statistics."""

    vocabulary: ShardedHashTable
    levels: Sequence[NgramLevel]
    n_tokens: int
    n_types: int


def train_model(
    docs: DataFrame,
    order: int = ORDER,
    folder: str | None = None,
    shard_grams: int = NGRAMS_PER_SHARD,
) -> NgramModel:
    """Count all n-grams in the documents and write the model tables to ``folder``.

    Duplicate rows are counted each time, and a null text contributes only an end token. The folder
    defaults to a temporary one for this application. It must be new or empty, and on a file system
    that is mounted or accessible through PyArrow.
    """
    spark = docs.sparkSession
    texts = select_corpus_columns(docs).select("text")
    folder = filesystem.qualify_path(
        spark, folder or create_temp_folder(spark, "ngrams")
    )
    if filesystem.list_directory(spark, folder):
        raise FileExistsError(f"{folder} is not empty")

    def create_table(
        name: str, n_records: float, n_counts: int, wide: bool = False
    ) -> ShardedHashTable:
        n_shards = shard_count(spark, n_records, shard_grams)
        return ShardedHashTable(filesystem.join(folder, name), n_shards, n_counts, wide)

    # Pre-aggregation within each task leaves far fewer records than there are words.
    vocabulary = create_table(
        "words", total_bytes(texts) / _TYPICAL_WORD_BYTES / 4, 2, wide=True
    )
    schema = "shard int, tokens long, types long"
    shard_stats = _aggregate_counts(
        texts, _count_words, vocabulary, _assign_word_ids, schema
    ).collect()
    vocabulary = vocabulary.holding(row.shard for row in shard_stats)
    n_tokens = sum(row.tokens for row in shard_stats)
    n_types = sum(row.types for row in shard_stats)

    n_ids = _FIRST_WORD_ID + vocabulary.n_shards * max(
        (row.types for row in shard_stats), default=0
    )
    number_type = np.int32 if max(n_ids, n_tokens) < 2**31 else np.int64
    count_fn = partial(_count_ngrams, vocabulary, order, number_type)
    levels = _count_levels(texts, count_fn, n_tokens, order, create_table)
    return NgramModel(vocabulary, levels, n_tokens, n_types)


def score_documents(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Score every document, without a shuffle.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` (the log10
    probability of the text), ``perplexity`` and ``base_score`` (the score under an additively
    smoothed unigram model). All out-of-vocabulary words share one extra vocabulary entry. A null
    text is scored as an empty one, and a model trained on an empty corpus scores every text 0.
    """
    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    scores = (
        select_corpus_columns(docs)
        .drop("row_key")
        .mapInArrow(partial(_score_batches, model), schema)
    )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def estimate_discounts(
    n1: int, n2: int, n3: int, n4: int
) -> tuple[float, float, float]:
    """Estimate discounts for counts of 1, 2 and 3+ from the number of n-grams with counts 1 to 4."""
    if not (n1 and n2 and n3 and n4):
        return _FALLBACK_DISCOUNTS
    ratio = n1 / (n1 + 2 * n2)
    discounts = (
        1 - 2 * ratio * n2 / n1,
        2 - 3 * ratio * n3 / n2,
        3 - 4 * ratio * n4 / n3,
    )
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS


def _count_levels(
    source: DataFrame, count_fn: Callable, n_records: int, order: int, table: Callable
) -> list[NgramLevel]:
    """Build levels up to ``order``, deriving each lower one from the distinct n-grams above it."""
    if not order:
        return []
    with short_lived():
        ngram_table = table(f"grams-{order}", n_records, 1)
        schema = "shard int, parcel binary, total long, n long, n1 long, n2 long, n3 long, n4 long"
        shards = _aggregate_counts(
            source, count_fn, ngram_table, _summarize_ngram_shard, schema
        )
        totals = shards.groupBy().sum("total", "n", "n1", "n2", "n3", "n4")
        total, n, n1, n2, n3, n4 = totals.fillna(0).first()

        contexts = total, n1, n2, n - n1 - n2
        if order > 1:
            contexts = table(f"contexts-{order}", n, 4)
            written_shards = _aggregate_counts(
                shards, _count_contexts, contexts, _write_counts, "shard int"
            )
            contexts = contexts.holding(row.shard for row in written_shards.collect())
        lower_levels = _count_levels(shards, _count_continuations, n, order - 1, table)
        written_shards = shards.mapInArrow(
            partial(_write_ngrams, ngram_table), "shard int"
        )
        ngram_table = ngram_table.holding(row.shard for row in written_shards.collect())
    return [
        *lower_levels,
        NgramLevel(ngram_table, contexts, estimate_discounts(n1, n2, n3, n4)),
    ]


class _NgramCounts(NamedTuple):
    """A columnar batch of token sequences and their counts."""

    tokens: list[np.ndarray]
    counts: list[np.ndarray]

    @classmethod
    def of(cls, records: pa.Table) -> Self:
        names = records.column_names
        tokens = [
            column_to_numpy(records, name)
            for name in names
            if name.startswith("tokens")
        ]
        return cls(
            tokens, [column_to_numpy(records, name) for name in names[len(tokens) :]]
        )

    def records(self) -> pa.Table:
        fields = self._asdict().items()
        return pa.table(
            {f"{field}{i}": col for field, cols in fields for i, col in enumerate(cols)}
        )

    def summed(self) -> tuple[np.ndarray, Self]:
        """Sum counts by token sequence and return the sorted hashes with their aggregated rows."""
        hashes = combine_hashes(self.tokens)
        sort_order = argsort_hashes(hashes)
        group_bounds = run_bounds(hashes[sort_order])
        first_rows = sort_order[group_bounds[:-1]]
        group_ends = group_bounds[1:] - 1
        counts = [
            np.cumsum(column[sort_order], dtype=column.dtype)[group_ends]
            for column in self.counts
        ]
        counts = [
            np.diff(cumulative, prepend=cumulative.dtype.type(0))
            for cumulative in counts
        ]
        return hashes[first_rows], type(self)(
            [column[first_rows] for column in self.tokens], counts
        )


def _aggregate_counts(
    source: DataFrame,
    count_fn: Callable,
    table: ShardedHashTable,
    finalize_fn: Callable,
    schema: str,
) -> DataFrame:
    """Sum the counts from ``count_fn``, then apply ``finalize_fn`` to each shard of ``table``."""

    def combine_and_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for buffered in coalesce_tables(
            counts.records() for counts in count_fn(batches)
        ):
            hashes, counts = _NgramCounts.of(buffered).summed()
            yield counts.records().append_column(
                "shard", pa.array(assign_shards(hashes, table.n_shards))
            )

    def reduce_shard(shard: int, records: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            [finalize_fn(table, shard, *_NgramCounts.of(records).summed())]
        )

    return stored(
        map_shards(source, combine_and_shard, table.n_shards, reduce_shard, schema)
    )


def _hash_tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token hashes and the bounds of each text."""
    texts = TextBuffer.of(column).lower_ascii()
    words = texts.words()
    hashes = np.insert(
        texts.hashes(words.starts, words.stops), words.bounds[1:], _END_HASH
    )
    return hashes, words.bounds + np.arange(len(words.bounds))


def _with_start_markers(
    ids: np.ndarray, bounds: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Left-pad each text with start markers; return the padded ids and the input ids' positions."""
    positions = np.arange(len(ids)) + (order - 1) * (bounds_to_row_indices(bounds) + 1)
    padded = np.full(len(ids) + (order - 1) * (len(bounds) - 1), _START_ID, ids.dtype)
    padded[positions] = ids
    return padded, positions


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[_NgramCounts]:
    for batch in split_batches(batches):
        token_hashes, counts = np.unique(
            _hash_tokens(batch["text"])[0], return_counts=True
        )
        yield _NgramCounts([token_hashes], [counts])


def _count_ngrams(
    vocabulary: ShardedHashTable,
    order: int,
    number_type: type,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[_NgramCounts]:
    for batch in split_batches(batches, limit=_BATCH_BYTES):
        token_hashes, bounds = _hash_tokens(batch["text"])
        ids, _ = vocabulary.lookup(combine_hashes([token_hashes]))
        padded, positions = _with_start_markers(ids.astype(number_type), bounds, order)
        ngrams = [padded[positions - lag] for lag in reversed(range(order))]
        yield _NgramCounts(ngrams, [np.ones(len(ids), number_type)])


def _count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[_NgramCounts]:
    for tokens, (counts,) in map(_NgramCounts.of, opened(batches)):
        count_buckets = np.array([counts == 1, counts == 2, counts > 2], counts.dtype)
        yield _NgramCounts(tokens[:-1], [counts, *count_buckets])


def _count_continuations(batches: Iterator[pa.RecordBatch]) -> Iterator[_NgramCounts]:
    for tokens, (counts,) in map(_NgramCounts.of, opened(batches)):
        yield _NgramCounts(tokens[1:], [np.ones_like(counts)])


def _assign_word_ids(
    vocabulary: ShardedHashTable, shard: int, hashes: np.ndarray, words: _NgramCounts
) -> dict:
    """Assign ids interleaved across shards, most frequent word first, as small ids compress well."""
    (counts,) = words.counts
    ranks = np.argsort(np.argsort(-counts, kind="stable"))
    vocabulary.write(
        shard, hashes, [_FIRST_WORD_ID + ranks * vocabulary.n_shards + shard, counts]
    )
    return {"shard": np.int32(shard), "tokens": counts.sum(), "types": len(counts)}


def _summarize_ngram_shard(
    _table: ShardedHashTable, shard: int, _hashes: np.ndarray, grams: _NgramCounts
) -> dict:
    (counts,) = grams.counts
    payload = {"shard": np.int32(shard), "parcel": serialize_records(grams.records())}
    counts_of_counts = {
        f"n{count}": np.count_nonzero(counts == count) for count in (1, 2, 3, 4)
    }
    return payload | {"total": counts.sum(), "n": len(counts)} | counts_of_counts


def _write_counts(
    table: ShardedHashTable, shard: int, hashes: np.ndarray, tally: _NgramCounts
) -> dict:
    table.write(shard, hashes, tally.counts)
    return {"shard": np.int32(shard)}


def _write_ngrams(
    table: ShardedHashTable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard, ngrams in zip(
            batch["shard"].to_pylist(), map(_NgramCounts.of, opened([batch]))
        ):
            table.write(shard, combine_hashes(ngrams.tokens), ngrams.counts)
        yield batch.select(["shard"])


def _score_batches(
    model: NgramModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    smoothed_total = model.n_tokens + ADDITIVE_SMOOTHING * (model.n_types + 1)
    for batch in split_batches(batches, limit=_BATCH_BYTES):
        token_hashes, bounds = _hash_tokens(batch["text"])
        ids, counts = model.vocabulary.lookup(combine_hashes([token_hashes]))
        unigram_probs = (counts + ADDITIVE_SMOOTHING) / smoothed_total
        token_probs = _compute_token_probabilities(
            model, *_with_start_markers(ids, bounds, len(model.levels))
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(bounds),
                "n_known": row_sums(ids != _UNKNOWN_ID, bounds),
                "base_score": row_sums(np.log10(unigram_probs), bounds),
                "score": row_sums(np.log10(token_probs), bounds),
            }
        )


def _compute_token_probabilities(
    model: NgramModel, ids: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Compute the probability of the token at each position, given the preceding tokens.

    Each order is interpolated with the next lower one, weighted by its discounted probability
    mass. Unigrams are interpolated with a uniform distribution over the vocabulary.
    """
    probs = np.full(len(positions), 1 / (model.n_types + 1))
    ngram_hashes = ngram_idx = None
    for order, level in enumerate(model.levels, 1):
        starts = positions - (order - 1)
        if order == 1:
            (total, *count_buckets), context_idx = np.array(level.contexts)[:, None], 0
        else:
            (total, *count_buckets), context_idx = (
                level.contexts.lookup_sorted(ngram_hashes),
                ngram_idx[starts],
            )
        discounted_mass = sum(
            discount * count for discount, count in zip(level.discounts, count_buckets)
        )
        scale = 1 / np.maximum(total, 1)
        backoff_weights = discounted_mass * scale + (total == 0)

        ngram_hashes, ngram_idx = distinct_hashes(window_hashes(ids, order))
        (counts,) = level.grams.lookup_sorted(ngram_hashes)
        discounted_counts = (
            counts - np.array([0, *level.discounts])[np.minimum(counts, 3)]
        )
        probs = (
            discounted_counts[ngram_idx[starts]] * scale[context_idx]
            + backoff_weights[context_idx] * probs
        )
    return probs
