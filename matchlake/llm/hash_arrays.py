"""Read-only lookup tables from 64-bit hashes to counts, stored as memory-mapped sorted arrays.

A table has one Arrow file per shard, written by the task that aggregated the shard. Workers on the
same machine share the OS page cache, and load only the pages that their lookups access.

Each shard's hash range is rescaled to the full 64 bits. The leading bits then select a bucket of
about a dozen entries, and only the next 32 bits are stored as a fingerprint. The false positive
rate is therefore about 3 in 10**9, unless the table is ``wide`` and stores full hashes. A count
takes one byte, or four in a wide table, and the few that overflow are stored separately.
"""

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field, replace
from itertools import pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles

from matchlake.llm.arrays import distinct_hashes, to_list_array, run_bounds
from matchlake.llm.shards import assign_shards

_MAX_MAPPED_SHARDS = 4_096


@dataclass(frozen=True)
class ShardedHashTable:
    """A table of ``n_counts`` counts per hash. ``folder`` must be accessible to all executors."""

    folder: str
    n_shards: int
    n_counts: int
    wide: bool = False
    empty_shards: frozenset[int] = frozenset()
    _mapped: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    def write(
        self, shard: int, hashes: np.ndarray, counts: Sequence[np.ndarray]
    ) -> None:
        """Write a shard's sorted hashes and count columns. Idempotent, so retries are safe."""
        counts = np.column_stack(counts).astype(np.int64)
        bucket_bits = max(1, len(hashes).bit_length() - 4)
        buckets, fingerprints = self._split(hashes, bucket_bits)
        count_limits = np.iinfo(np.uint32 if self.wide else np.uint8)
        overflow_indices = np.flatnonzero(counts.max(axis=1) >= count_limits.max)
        arrays = {
            "bucket_bounds": np.int32(
                np.searchsorted(buckets, np.arange(2**bucket_bits + 1))
            ),
            "tails": fingerprints,
            "counts": np.minimum(counts, count_limits.max)
            .astype(count_limits.dtype)
            .ravel(),
            "large_places": overflow_indices,
            "large_counts": counts[overflow_indices].ravel(),
        }
        table = pa.table(
            {
                name: to_list_array(array, [0, len(array)])
                for name, array in arrays.items()
            }
        )
        filesystem, path = _locate(f"{self.folder}/{shard}.arrow")
        filesystem.create_dir(path.rpartition("/")[0])
        temp_path = f"{path}.{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_file(
            sink, table.schema
        ) as writer:
            writer.write(table)
        filesystem.move(temp_path, path)

    def holding(self, written_shards: Iterable[int]) -> Self:
        """Return the finalized table. A missing file for any of ``written_shards`` is an error."""
        return replace(
            self,
            empty_shards=frozenset(range(self.n_shards)).difference(written_shards),
        )

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Return the count columns for ``hashes``, with zeros for hashes that are not found."""
        unique_hashes, inverse = distinct_hashes(hashes)
        return self.lookup_sorted(unique_hashes).take(inverse, axis=1)

    def lookup_sorted(self, hashes: np.ndarray) -> np.ndarray:
        """Like ``lookup``, but for hashes in ascending order, so each file is read sequentially."""
        shards = assign_shards(hashes, self.n_shards)
        counts = np.zeros((self.n_counts, len(hashes)), np.int64)
        for start, stop in pairwise(run_bounds(shards)):
            if (shard := int(shards[start])) not in self.empty_shards:
                counts[:, start:stop] = self._search(shard, hashes[start:stop]).T
        return counts

    def _split(
        self, hashes: np.ndarray, bucket_bits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        rescaled = hashes * np.uint64(self.n_shards)
        buckets = (rescaled >> np.uint64(64 - bucket_bits)).view(np.int64)
        if self.wide:
            return buckets, hashes
        return buckets, (rescaled >> np.uint64(32 - bucket_bits)).astype(np.uint32)

    def _search(self, shard: int, hashes: np.ndarray) -> np.ndarray:
        if shard not in self._mapped:
            if len(self._mapped) == _MAX_MAPPED_SHARDS:
                self._mapped.popitem()
            arrays = _memory_map_arrays(f"{self.folder}/{shard}.arrow")
            self._mapped[shard] = *arrays, int(np.diff(arrays[0]).max())
        (
            bounds,
            fingerprints,
            capped_counts,
            overflow_indices,
            overflow_counts,
            max_bucket_size,
        ) = self._mapped[shard]

        buckets, targets = self._split(hashes, (len(bounds) - 1).bit_length() - 1)
        indices = np.int64(bounds.take(buckets))
        last_indices = np.int64(bounds[1:].take(buckets)) - 1
        is_nonempty = indices <= last_indices
        for power in reversed(range((max_bucket_size - 1).bit_length())):
            probes = np.minimum(indices + 2**power, last_indices)
            indices += (fingerprints.take(probes) <= targets) * 2**power
        indices = np.minimum(indices, last_indices)

        counts = capped_counts.reshape(-1, self.n_counts).take(indices, axis=0)
        counts[
            np.flatnonzero(~is_nonempty | (fingerprints.take(indices) != targets))
        ] = 0
        saturated_rows = (
            np.flatnonzero(counts == np.iinfo(capped_counts.dtype).max) // self.n_counts
        )
        overflow_rows = np.searchsorted(overflow_indices, indices[saturated_rows])
        counts = counts.astype(np.int64)
        counts[saturated_rows] = overflow_counts.reshape(-1, self.n_counts)[
            overflow_rows
        ]
        return counts


def _locate(address: str) -> tuple[fs.FileSystem, str]:
    if address.startswith("file:"):
        return fs.LocalFileSystem(), address.removeprefix("file:")
    return fs.FileSystem.from_uri(address)


def _memory_map_arrays(address: str) -> list[np.ndarray]:
    """Memory-map a file's arrays. A remote file is downloaded first, once per executor."""
    filesystem, path = _locate(address)
    if not isinstance(filesystem, fs.LocalFileSystem):
        local_path = Path(
            SparkFiles.getRootDirectory(), uuid.uuid5(uuid.NAMESPACE_URL, address).hex
        )
        if not local_path.exists():
            temp_path = local_path.with_suffix(f".{uuid.uuid4().hex}")
            fs.copy_files(path, str(temp_path), source_filesystem=filesystem)
            temp_path.rename(local_path)
        path = str(local_path)
    with pa.memory_map(path) as source:
        batch = pa.ipc.open_file(source).get_batch(0)
        return [column.values.to_numpy() for column in batch.columns]
