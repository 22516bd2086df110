"""Tokenize documents and pack them into training sequences with little padding.

A document is split into chunks only if it exceeds the sequence length::

    sequences = assemble_sequences(pack(tokenize_and_chunk(docs, tokenizer_file)))
"""

import os
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    col,
    collect_list,
    expr,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from matchlake.llm.arrays import positions_in_rows
from matchlake.llm.packing_plan import PackingPattern, plan_patterns
from matchlake.llm.steps import select_corpus_columns, stored, stores_result
from matchlake.llm.texts import (
    TextBuffer,
    map_distinct_words,
    split_batches,
    decode_strings,
)
from matchlake.operators.ordered import add_row_numbers
from matchlake.sources.literals import create_small_df

SEQUENCE_TOKENS = 4_096
END_ID = 2
ID_TYPE = np.dtype("<u4")

_SIZE_CLASSES = 256
_ENCODE_BATCH_SIZE = 1_000
_SLOT_SCHEMA = (
    "size long, first_rank long, last_rank long, first_sequence long, per_sequence long"
)


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into chunks of up to ``max_tokens`` ids.

    Returns one row per chunk with ``doc_id``, ``row_key``, ``start`` (token offset in the document),
    ``length``, ``doc_tokens`` and ``ids`` (little-endian uint32 bytes). A null or empty text
    produces one chunk containing only the end id.
    """
    tokenizer_json = Tokenizer.from_file(str(tokenizer_file)).to_str()
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast((tokenizer_json, {}))

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, word_cache = _get_cached_tokenizer(*broadcast_tokenizer.value)
        for batch in split_batches(batches, limit=2 * 2**20):
            encoded = _encode_texts(tokenizer, batch["text"], word_cache)
            ends = encoded.bounds[1:] // ID_TYPE.itemsize
            ids = np.insert(encoded.data.view(ID_TYPE), ends, end_id)
            doc_tokens = np.diff(ends, prepend=0) + 1
            n_chunks = -(-doc_tokens // max_tokens)
            rows = np.repeat(np.arange(len(batch)), n_chunks)
            starts = positions_in_rows(n_chunks) * max_tokens
            lengths = np.minimum(doc_tokens[rows] - starts, max_tokens)
            byte_bounds = np.append(0, np.cumsum(lengths)) * ID_TYPE.itemsize
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "row_key": batch["row_key"].take(rows),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_tokens[rows],
                    "ids": TextBuffer(ids.view(np.uint8), byte_bounds).to_arrow(),
                }
            )

    schema = "doc_id long, row_key long, start long, length long, doc_tokens long, ids binary"
    return select_corpus_columns(docs).mapInArrow(chunk_batches, schema)


@stores_result
def pack(pieces: DataFrame, max_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in it, both zero-based and contiguous.

    ``pieces`` requires ``row_key``, ``start`` and ``length``; other columns are passed through.
    Lengths are rounded up into at most 256 size classes, and only their histogram is collected to
    the driver. Chunks are then ranked globally by size and joined to the packing plan, which has a
    few rows per class, to compute each chunk's sequence from its rank.
    """
    n_classes = min(_SIZE_CLASSES, max_tokens)
    pieces = stored(pieces)
    sized_chunks = pieces.select(
        struct("*").alias("piece"),
        expr(f"(length * {n_classes} + {max_tokens - 1}) div {max_tokens} AS size"),
    )
    histogram = dict(sized_chunks.groupBy("size").count().take(n_classes + 1))
    if not histogram.keys() <= set(range(1, n_classes + 1)):
        raise ValueError(f"Every piece must hold from 1 to {max_tokens} tokens")

    slots = _assign_slots(plan_patterns(histogram, n_classes), Counter(histogram))
    slots = create_small_df(
        pieces.sparkSession, slots, StructType.fromDDL(_SLOT_SCHEMA)
    )
    assigned_chunks = (
        add_row_numbers(sized_chunks, ["size", "piece.row_key", "piece.start"], "rank")
        .join(broadcast(slots), "size")
        .filter("rank BETWEEN first_rank AND last_rank")
        .withColumn(
            "sequence_id", expr("first_sequence + (rank - first_rank) div per_sequence")
        )
    )
    cumulative_length = F.sum("piece.length").over(
        Window.partitionBy("sequence_id").orderBy("rank")
    )
    return assigned_chunks.select(
        "piece.*",
        "sequence_id",
        (cumulative_length - col("piece.length")).alias("offset"),
    )


def assemble_sequences(
    packed: DataFrame, max_tokens: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, chunk ``offsets`` and ``ids``.

    The ids are padded to ``max_tokens`` unless the token count is a power of two.
    """
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        max_tokens
    )
    ids = rpad(
        expr("aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids))"),
        (padded_length * ID_TYPE.itemsize).cast("int"),
        lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    offsets = col("pieces.offset").alias("offsets")
    return sequences.select("sequence_id", "n_tokens", offsets, ids.alias("ids"))


def _get_cached_tokenizer(tokenizer_json: str, cache: dict) -> tuple[Tokenizer, dict]:
    """Return the worker's tokenizer and word cache, reused across tasks through ``cache``.

    Each tokenizer leaks a cache in every thread that uses it, so only one is created per worker.
    Parallelism is disabled by default because a task has only one core.
    """
    if not cache:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        cache.update(tokenizer=Tokenizer.from_str(tokenizer_json), memo={})
        cache["tokenizer"].no_truncation()
        cache["tokenizer"].no_padding()
    return cache["tokenizer"], cache["memo"]


def _encode_texts(
    tokenizer: Tokenizer, column: pa.Array, word_cache: dict
) -> TextBuffer:
    """Return the token ids of each text as bytes.

    If the tokenizer treats whitespace purely as a separator, each distinct word is encoded once.
    """

    def encode(texts: list[str]) -> list[bytes]:
        return [
            np.array(encoding.ids, ID_TYPE).tobytes()
            for start in range(0, len(texts), _ENCODE_BATCH_SIZE)
            for encoding in tokenizer.encode_batch_fast(
                texts[start : start + _ENCODE_BATCH_SIZE], add_special_tokens=False
            )
        ]

    probe = " It's\t12 o'clock,\n\nsaid  Zoë\v-\f(twice)\r! "
    if encode([probe]) != [b"".join(encode(probe.split()))]:
        return TextBuffer.of(
            pa.array(encode(decode_strings(column)), pa.large_binary())
        )

    texts = TextBuffer.of(column)
    words = texts.words()
    distinct_encodings, indices = map_distinct_words(
        texts.pick(words.starts, words.stops), encode, word_cache
    )
    encoded_words = TextBuffer.of(
        pa.array(distinct_encodings, pa.large_binary()).take(indices)
    )
    return TextBuffer(encoded_words.data, encoded_words.bounds[words.bounds])


def _assign_slots(
    patterns: Sequence[PackingPattern], histogram: Counter
) -> Iterator[dict]:
    """Assign each packing pattern a range of global chunk ranks for each of its size classes."""
    rank_offsets = {
        size: sum(histogram[smaller] for smaller in range(size)) for size in histogram
    }
    first_sequence = 0
    for sizes, repeats in patterns:
        for size, count in sizes.items():
            yield {
                "size": size,
                "first_rank": rank_offsets[size] + 1,
                "last_rank": rank_offsets[size] + count * repeats,
                "first_sequence": first_sequence,
                "per_sequence": count,
            }
            rank_offsets[size] += count * repeats
        first_sequence += repeats
