"""Flat array representation of text batches, for vectorized processing without per-word loops."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matchlake.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    mix64,
    positions_in_rows,
    concat_ranges,
    row_sums,
    slices_by_weight,
)
from matchlake.llm.workers import returning_memory

MAX_BATCH_BYTES = 2**20

_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_BYTES = 40


def split_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    limit: int = MAX_BATCH_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches to at most ``limit`` bytes of ``column`` (or one row) to bound memory usage."""
    with returning_memory():
        for batch in batches:
            sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
            for row_slice in slices_by_weight(sizes, limit):
                yield batch[row_slice]


def apply_in_batches(func: Callable[..., dict], *columns: pa.Array) -> pa.StructArray:
    """Apply ``func``, which returns a dict of arrays, in batches sized by the first column."""
    batch = pa.record_batch(list(columns), names=[str(i) for i in range(len(columns))])
    results = [
        pa.record_batch(func(*chunk.columns)) for chunk in split_batches([batch], "0")
    ]
    return pa.concat_batches(results).to_struct_array()


class WordSpans(NamedTuple):
    """Byte spans of all words in a batch, and the word index bounds of each text."""

    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``width``-word window in a text."""
        counts = np.maximum(np.diff(self.bounds) - width + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.bounds[:-1], counts
        )


class TextBuffer(NamedTuple):
    """A batch of texts stored in one contiguous byte buffer."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Self:
        """Create a view of a string or binary column. Nulls become empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[bounds[0] : bounds[-1]], bounds - bounds[0])

    def to_arrow(self) -> pa.Array:
        """Convert the texts to an Arrow binary array."""
        return _to_binary_array(self.data, self.bounds).cast(pa.binary())

    def lower_ascii(self) -> Self:
        """Return a copy with ASCII letters lowercased."""
        is_upper = (self.data - np.uint8(ord("A"))) < 26
        return self._replace(data=self.data + is_upper.view(np.uint8) * np.uint8(32))

    def words(self) -> WordSpans:
        """Return the spans of all words, splitting on ASCII whitespace."""
        is_word_byte = (self.data != ord(" ")) & ((self.data - np.uint8(ord("\t"))) > 4)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        stops = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return WordSpans(starts, stops, np.searchsorted(starts, self.bounds))

    def continuation_bytes(self) -> np.ndarray:
        """Return a boolean mask of the UTF-8 continuation bytes."""
        return (self.data & np.uint8(0xC0)) == 0x80

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each span, reading eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = stops - starts
        hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        hashes += lengths.astype(np.uint64) * GOLDEN_GAMMA

        long_spans = np.flatnonzero(lengths > 8)
        chunk_counts = (lengths[long_spans] - 1) // 8
        chunk_indices = positions_in_rows(chunk_counts) + 1
        offsets = np.repeat(starts[long_spans], chunk_counts) + 8 * chunk_indices
        chunks = (
            uint64_view[offsets]
            & _LOW_BYTE_MASKS[
                np.minimum(np.repeat(stops[long_spans], chunk_counts) - offsets, 8)
            ]
        )
        hashes[long_spans] += row_sums(
            mix64(chunks + mix64(chunk_indices)), lengths_to_bounds(chunk_counts)
        )
        return hashes

    def cut(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Extract arbitrary byte spans as a binary array."""
        data = self.data.tobytes()
        spans = zip(starts.tolist(), stops.tolist())
        return pa.array([data[start:stop] for start, stop in spans], pa.binary())

    def pick(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Extract sorted, non-overlapping spans as a large binary array. Faster than ``cut``."""
        offsets = np.append(np.column_stack([starts, stops]), len(self.data))
        return _to_binary_array(self.data, offsets).take(
            np.arange(0, 2 * len(starts), 2)
        )

    def single_spaced(self, words: WordSpans) -> Self:
        """Join each text's words with a single space."""
        word_lists = pa.LargeListArray.from_arrays(
            words.bounds, self.pick(words.starts, words.stops)
        )
        return self.of(pc.binary_join(word_lists, pa.scalar(b" ", pa.large_binary())))


def _to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def decode_strings(column: pa.Array | pa.ChunkedArray) -> list[str]:
    """Decode a string or binary column. Nulls become empty strings; invalid UTF-8 is replaced."""
    values = column.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return [(value or b"").decode(errors="replace") for value in values]


def normalize_texts(
    texts: list[str], keep_char: Callable[[str], bool]
) -> tuple[np.ndarray, np.ndarray]:
    """Keep and lowercase the characters accepted by ``keep_char``; return code points and bounds.

    Each run of other characters collapses to one space, and each text starts and ends with a space.
    """
    code_points = np.frombuffer(
        "".join(f" {text} " for text in texts).encode("utf-32-le"), np.uint32
    )
    bounds = lengths_to_bounds(np.array([len(text) + 2 for text in texts], np.int64))
    lookup_table = np.full(code_points.max(initial=127) + 1, ord(" "), np.uint32)
    for code_point in [
        *range(128),
        *np.unique(code_points[code_points > 127]).tolist(),
    ]:
        if keep_char(chr(code_point)):
            lookup_table[code_point] = ord(chr(code_point).lower()[0])
    code_points = lookup_table.take(code_points)

    keep_mask = code_points != ord(" ")
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[bounds[:-1]] = True
    return code_points[keep_mask], bounds - np.searchsorted(
        np.flatnonzero(~keep_mask), bounds
    )


def map_distinct_words(
    words: pa.Array, func: Callable[[list[str]], list], cache: dict
) -> tuple[list, np.ndarray]:
    """Apply ``func`` to the distinct words. Return its results and each word's index into them.

    ``cache`` holds the results for a bounded number of short words across calls. If it is broadcast
    as an empty dictionary, each worker populates its own copy and reuses it across tasks.
    """
    encoded = words.dictionary_encode()
    distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
    results = list(map(cache.get, distinct_words))
    cache_misses = [i for i, result in enumerate(results) if result is None]
    new_results = func(
        [distinct_words[i].decode(errors="replace") for i in cache_misses]
    )
    for i, result in zip(cache_misses, new_results):
        results[i] = result
        if (
            len(cache) < _MAX_CACHED_WORDS
            and len(distinct_words[i]) <= _MAX_CACHED_WORD_BYTES
        ):
            cache[distinct_words[i]] = result
    return results, encoded.indices.to_numpy()
