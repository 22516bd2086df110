"""Shuffle large numbers of small records into shards that each fit in a task's memory.

Operators that emit a record per word or suffix would spend most of their time and disk on Spark's
per-row overhead. Instead, each shuffled row carries a *payload* in its ``parcel`` column: a task's
records for one shard, serialized as a small compressed Parquet table.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from matchlake.llm.arrays import (
    argsort_groups,
    column_to_numpy,
    find_duplicate_hashes,
    run_bounds,
)
from matchlake.llm.workers import returning_memory

MAX_FAN_OUT = 1_024

_SHUFFLE_PAYLOAD_SCHEMA = "address int, parcel binary"
_BUFFER_BYTES = 24 * 2**20


def shard_count(spark: SparkSession, total: float, per_shard: float) -> int:
    """Return the number of shards needed to stay within ``per_shard``, at least one per core."""
    return max(ceil(total / per_shard), spark.sparkContext.defaultParallelism)


def assign_shards(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Map each 64-bit hash to a shard id by splitting the hash space into equal, ordered ranges."""
    shift, count = np.uint64(32), np.uint64(n_shards)
    carry = hashes.astype(np.uint32) * count >> shift
    return ((hashes >> shift) * count + carry >> shift).astype(np.int32)


def map_shards(
    df: DataFrame,
    scatter: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.Table]],
    n_shards: int,
    work: Callable[[int, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Map ``df`` to records with ``scatter``, shuffle them, and apply ``work`` to each shard.

    The ``shard`` column holds each record's target shard. ``work`` receives the shard id and the
    remaining columns, with rows in no particular order. It is not called for empty shards.

    With more than ``MAX_FAN_OUT`` shards, payloads would be too small to justify their overhead.
    In that case records are first shuffled to a range of shards, then regrouped into new payloads.
    """
    reach = 1
    while reach * MAX_FAN_OUT < n_shards:
        reach *= MAX_FAN_OUT
    payloads = df.mapInArrow(
        partial(_partition_and_serialize, scatter, reach), _SHUFFLE_PAYLOAD_SCHEMA
    )
    while reach > 1:
        partition_id = col("address") * reach + spark_partition_id() % reach
        payloads = payloads.repartitionById(
            ceil(n_shards / reach) * reach, partition_id
        )
        reach //= MAX_FAN_OUT
        payloads = payloads.mapInArrow(
            partial(_partition_and_serialize, opened, reach), _SHUFFLE_PAYLOAD_SCHEMA
        )
    return payloads.repartitionById(n_shards, "address").mapInArrow(
        partial(_process_shard, work), schema
    )


def keep_duplicate_records(
    df: DataFrame,
    make_records: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.Table]],
    n_shards: int,
    schema: str,
) -> DataFrame:
    """Map ``df`` to records and keep those whose 64-bit ``hash`` occurs more than once.

    Duplicates within a task are flagged before the shuffle. One record per hash goes to that hash's
    shard to match records from other tasks. The rest are spread across shards to avoid skew.
    """

    def route_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for records in coalesce_tables(make_records(batches)):
            hashes = column_to_numpy(records, "hash").view(np.uint64)
            is_duplicate, is_extra_copy = find_duplicate_hashes(hashes)
            shard_ids = assign_shards(hashes, n_shards)
            shard_ids[is_extra_copy] = np.flatnonzero(is_extra_copy) % n_shards
            yield records.append_column("repeated", [is_duplicate]).append_column(
                "shard", [shard_ids]
            )

    def select_duplicates(_: int, records: pa.Table) -> pa.Table:
        is_duplicate, _ = find_duplicate_hashes(
            column_to_numpy(records, "hash").view(np.uint64)
        )
        return records.drop_columns("repeated").filter(
            is_duplicate | column_to_numpy(records, "repeated")
        )

    return map_shards(df, route_records, n_shards, select_duplicates, schema)


def serialize_records(records: pa.Table) -> bytes:
    """Serialize records to a compressed Parquet payload."""
    sink = pa.BufferOutputStream()
    integer_columns = [
        field.name for field in records.schema if pa.types.is_integer(field.type)
    ]
    pq.write_table(
        records,
        sink,
        compression="zstd",
        use_dictionary=False,
        use_byte_stream_split=integer_columns,
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def opened(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Deserialize each payload in the ``parcel`` column into a table of records."""
    for batch in batches:
        for payload in batch["parcel"]:
            yield pq.ParquetFile(pa.BufferReader(payload.as_buffer())).read(
                use_threads=False
            )


def coalesce_tables(
    tables: Iterable[pa.Table], limit: int = _BUFFER_BYTES
) -> Iterator[pa.Table]:
    """Concatenate small tables into non-empty tables of about ``limit`` bytes."""
    buffer, buffered_bytes = [], 0
    for table in filter(len, tables):
        buffer.append(table)
        buffered_bytes += table.nbytes
        if buffered_bytes >= limit:
            combined = pa.concat_tables(buffer).combine_chunks()
            buffer = []
            buffered_bytes = 0
            yield combined
    if buffer:
        yield pa.concat_tables(buffer).combine_chunks()


def _partition_and_serialize(
    scatter: Callable, reach: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for records in coalesce_tables(scatter(batches)):
        destinations = column_to_numpy(records, "shard") // reach
        records = records if reach > 1 else records.drop_columns("shard")
        if (destinations[1:] < destinations[:-1]).any():
            order = argsort_groups(destinations)
            destinations, records = destinations[order], records.take(order)
        bounds = run_bounds(destinations)
        payloads = [
            serialize_records(records[start:stop])
            for start, stop in zip(bounds, bounds[1:])
        ]
        yield pa.record_batch(
            {"address": destinations[bounds[:-1]], "parcel": payloads}
        )


def _process_shard(
    work: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if shard_batches := list(batches):
        shard_id = shard_batches[0]["address"][0].as_py()
        with returning_memory():
            yield from work(
                shard_id, pa.concat_tables(opened(shard_batches)).combine_chunks()
            ).to_batches()
