"""Quality rules: remove boilerplate lines and reject documents with too little content left.

Menus, cookie notices and licence lines are rare within a document but common across the documents
of one host. Lines are compared by a hash of their lowercased words, with digits normalized to 0.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    count_distinct,
    expr,
    inline,
    make_valid_utf8,
    sort_array,
    struct,
    xxhash64,
)

from matchlake.llm.arrays import (
    to_list_array,
    mix64,
    find_duplicate_hashes,
    bounds_to_row_indices,
    row_sums,
    run_bounds,
    sequence_hashes,
    window_hashes,
)
from matchlake.llm.steps import (
    join_on_document_keys,
    select_corpus_columns,
    replace_document_text,
    stored,
    stores_result,
    whole,
)
from matchlake.llm.texts import TextBuffer, WordSpans, split_batches

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WIDTH = 3


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for removing lines and rejecting documents."""

    max_host_documents: int = 10
    """Remove a line from a host's documents if more than this many of them contain it."""
    max_documents: int = 100
    """Remove a line from all documents if its count summed across hosts exceeds this."""
    min_words: int = 50
    """Minimum words per document, both before and after line removal."""
    max_repeat_percent: int = 50
    """Maximum percentage of a document's words covered by repeated trigrams."""
    max_removed_percent: int = 50
    """Maximum percentage of a document's words in removed lines."""


@stores_result
def judge_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Compute quality metrics, find boilerplate lines and flag the documents to keep.

    Returns ``doc_id``, ``row_key`` and

    * ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (of ``#*$%&|<>``);
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line of the text;
    * ``n_repeat_words``: words covered by trigrams that occur more than once in the text;
    * ``base_failed``: the text is too short or too repetitive before line removal;
    * ``kept``: the text passes the base checks and retains enough words after line removal;
    * ``removed_lines``: the zero-based indices of the removed lines, and ``n_removed_words``.

    Documents with identical text count once per host, so a duplicated article is not mistaken for
    boilerplate. Null hosts are grouped as one host. A null or empty text has zero counts and fails.
    """
    keys = xxhash64(host).alias("host"), xxhash64("text").alias("text_key")
    texts = select_corpus_columns(docs, *keys).withColumn(
        "text", make_valid_utf8("text")
    )
    metrics = stored(
        texts.mapInArrow(
            _compute_quality_metrics,
            "doc_id long, row_key long, host long, text_key long, n_words long, word_chars long,"
            "n_symbols long, n_dup_lines long, n_repeat_words long,"
            "lines array<struct<line_key: long, number: long, words: long>>",
        )
    )
    lines = metrics.select("doc_id", "row_key", "host", "text_key", inline("lines"))
    removed_lines = (
        lines.join(
            _find_frequent_lines(lines, rules), ["line_key", "host"], "left_semi"
        )
        .groupBy("doc_id", "row_key")
        .agg(sort_array(collect_set(struct("number", "words"))).alias("removed"))
    )

    n_words = col("n_words")
    n_removed_words = expr(
        "coalesce(aggregate(removed.words, 0L, (total, words) -> total + words), 0L)"
    )
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    exceeds_removal_limit = 100 * n_removed_words > rules.max_removed_percent * n_words
    failed_after_removal = exceeds_removal_limit | (
        n_words - n_removed_words < rules.min_words
    )
    result_columns = {
        "base_failed": base_failed,
        "kept": ~base_failed & ~failed_after_removal,
        "n_removed_words": n_removed_words,
        "removed_lines": coalesce("removed.number", array()),
    }
    return (
        join_on_document_keys(metrics.drop("lines"), removed_lines)
        .withColumns(result_columns)
        .drop("removed")
    )


def strip_boilerplate(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Return the documents that pass ``judge_quality``, with boilerplate lines removed."""
    passing_docs = judge_quality(docs, rules, host).filter("kept")
    removals = passing_docs.select("doc_id", "row_key", "removed_lines").distinct()
    remaining_lines = expr(
        r"filter(split(doc.text, '\n'), (_, at) -> !array_contains(removed_lines, at))"
    )
    return replace_document_text(
        join_on_document_keys(whole(docs), removals, "inner"),
        array_join(remaining_lines, "\n"),
    )


def _find_frequent_lines(lines: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the (line, host) pairs that exceed the per-host or global frequency threshold.

    Both counts are partially aggregated before each shuffle.
    """
    host_counts = lines.groupBy("line_key", "host").agg(
        count_distinct("text_key").alias("n")
    )
    global_counts = host_counts.groupBy("line_key").agg(F.sum("n").alias("total"))
    globally_frequent = global_counts.filter(col("total") > rules.max_documents)
    return host_counts.join(globally_frequent, "line_key", "left").filter(
        (col("n") > rules.max_host_documents) | col("total").isNotNull()
    )


def _compute_quality_metrics(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    is_symbol = np.isin(np.arange(256), list(_SYMBOLS))
    for batch in split_batches(batches):
        texts = TextBuffer.of(batch["text"])
        words = texts.words()
        word_bytes = row_sums(words.stops - words.starts, words.bounds)
        lines, n_dup_lines = _extract_lines(
            texts, words, _hash_normalized_words(batch["text"])
        )
        yield pa.record_batch(
            {name: batch[name] for name in ("doc_id", "row_key", "host", "text_key")}
            | {
                "n_words": np.diff(words.bounds),
                "word_chars": word_bytes - texts.count(texts.continuation_bytes()),
                "n_symbols": texts.count(is_symbol.take(texts.data)),
                "n_dup_lines": n_dup_lines,
                "n_repeat_words": _count_repeated_words(texts, words),
                "lines": lines,
            }
        )


def _count_repeated_words(texts: TextBuffer, words: WordSpans) -> np.ndarray:
    rows, window_starts = words.windows(_REPEAT_WIDTH)
    ngram_hashes = window_hashes(texts.hashes(words.starts, words.stops), _REPEAT_WIDTH)
    repeated, _ = find_duplicate_hashes(ngram_hashes[window_starts] + mix64(rows))
    is_covered = np.zeros(len(words.starts), bool)
    is_covered[window_starts[repeated, None] + np.arange(_REPEAT_WIDTH)] = True
    return row_sums(is_covered, words.bounds)


def _hash_normalized_words(column: pa.Array) -> np.ndarray:
    lowercased = TextBuffer.of(pc.utf8_lower(column))
    is_digit = (lowercased.data - np.uint8(ord("0"))) < 10
    normalized = lowercased._replace(
        data=np.where(is_digit, np.uint8(ord("0")), lowercased.data)
    )
    words = normalized.words()
    return normalized.hashes(words.starts, words.stops)


def _extract_lines(
    texts: TextBuffer, words: WordSpans, word_hashes: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return each text's non-blank lines and the number that exactly duplicate an earlier line."""
    newlines = np.flatnonzero(texts.data == ord("\n"))
    word_rows = bounds_to_row_indices(words.bounds)
    newlines_before = np.searchsorted(newlines, words.starts)
    word_bounds = run_bounds(word_rows, newlines_before)
    rows = word_rows[word_bounds[:-1]]
    newlines_before = newlines_before[word_bounds[:-1]]
    line_bounds = np.searchsorted(rows, np.arange(len(texts.bounds)))

    delimiter_offsets = np.concatenate([[-1], newlines, [len(texts.data)]])
    starts = np.maximum(delimiter_offsets[newlines_before] + 1, texts.bounds[rows])
    stops = np.minimum(delimiter_offsets[newlines_before + 1], texts.bounds[rows + 1])
    _, is_duplicate = find_duplicate_hashes(texts.hashes(starts, stops) + mix64(rows))

    fields = {
        "line_key": sequence_hashes(word_hashes, word_bounds).view(np.int64),
        "number": newlines_before - np.searchsorted(newlines, texts.bounds[rows]),
        "words": np.diff(word_bounds),
    }
    lines = pa.record_batch(fields).to_struct_array()
    return to_list_array(lines, line_bounds), row_sums(is_duplicate, line_bounds)
