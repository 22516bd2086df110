"""Run streaming jobs on live input or backfill them from an archive."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from matchlake import filesystem
from matchlake.scratch import new_scratch_path, short_lived, create_temp_folder
from matchlake.session import using_settings, using_shuffle_partitions

# Number of hash buckets in a keyed table. A batch reads and rewrites only the buckets for its keys.
# Increase this for large tables so that each bucket holds only a few files.
N_BUCKETS = 32


class StreamJob(NamedTuple):
    """A streaming DataFrame with its micro-batch handler and a reader for its output table."""

    stream: DataFrame
    folder: str
    """Root directory for the job's tables and checkpoint, which must be kept together."""
    apply: Callable[[DataFrame, str], None]
    """Process a micro-batch, given its rows and name. Both are unchanged on retry after failure."""
    read: Callable[[], DataFrame]
    state_partitions: int | None = None
    """Partition count override for small state. Defaults to the session's shuffle partitions."""

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the job with an optional trigger, e.g. ``processingTime="1 minute"``."""
        writer = (
            self.stream.writeStream.outputMode("update")
            .option("checkpointLocation", filesystem.join(self.folder, "progress"))
            .foreachBatch(self._take_batch)
        )
        if trigger:
            writer = writer.trigger(**trigger)
        if self.state_partitions is None:
            return writer.start()
        # A streaming query copies the session config when it starts.
        with using_shuffle_partitions(self.stream.sparkSession, self.state_partitions):
            return writer.start()

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(availableNow=True).awaitTermination()

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with short_lived():
            self.apply(batch_df, f"batch-{batch_id}")


def read_arrivals(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read Parquet files under ``input_dir`` recursively as a stream."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(input_dir))


def replay(
    archive_df: DataFrame,
    arrival_order: Column,
    make_job: Callable[[DataFrame, str], StreamJob],
    n_chunks: int = 3,
) -> DataFrame:
    """Backfill a streaming job from an archived table and return the job's final table.

    The archive is replayed unchanged in similarly sized chunks, ordered by the numeric column
    ``arrival_order``. For each chunk, the job resumes from its checkpoint, processes it and stops.
    """
    spark = archive_df.sparkSession
    quantiles = [i / n_chunks for i in range(1, n_chunks)]
    bounds = archive_df.select(arrival_order.alias("arrival")).approxQuantile(
        "arrival", quantiles, 0.01
    )
    chunk_id = sum(
        (when(arrival_order > bound, 1).otherwise(0) for bound in bounds), lit(0)
    )
    with short_lived():
        temp_dir = create_temp_folder(spark, "deliveries")
        staging_dir = filesystem.join(temp_dir, "waiting")
        input_dir = filesystem.join(temp_dir, "inbox")
        # Keep a writer open per chunk to avoid sorting and spilling the whole archive.
        writer_conf = {"spark.sql.maxConcurrentOutputFileWriters": str(n_chunks + 1)}
        with using_settings(spark, writer_conf):
            archive_df.withColumn("delivery", chunk_id).write.partitionBy(
                "delivery"
            ).parquet(staging_dir)
        filesystem.make_directory(spark, input_dir)
        job = make_job(
            read_arrivals(spark, input_dir, archive_df.schema),
            new_scratch_path(spark, "replay"),
        )
        for name in filesystem.list_directory(spark, staging_dir):
            if name.startswith("delivery="):
                filesystem.move(
                    spark,
                    filesystem.join(staging_dir, name),
                    filesystem.join(input_dir, name),
                )
                job.catch_up()
    return job.read()
