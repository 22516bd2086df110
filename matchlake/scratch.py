"""Intermediate results, persisted to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from matchlake import filesystem

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="matchlake-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint folder, for output with no explicit destination."""
    return filesystem.join(
        shared_folder(spark), "matchlake", f"{prefix}-{uuid.uuid4().hex}"
    )


def create_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Create a scratch folder, deleted when the ``short_lived`` block or the application exits."""
    folder = new_scratch_path(spark, prefix)
    fs, hadoop_path = filesystem.resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)
    if cleanup := _cleanup_stack.get():
        cleanup.callback(fs.delete, hadoop_path, True)
    else:
        fs.deleteOnExit(hadoop_path)
    return folder


def materialize(
    df: DataFrame,
    partition_by: Sequence[str] = (),
    spark: SparkSession | None = None,
    gathered: bool = False,
) -> DataFrame:
    """Write ``df`` to a temporary Parquet table on shared storage and read it back.

    This truncates the lineage like a checkpoint. It also enables column and partition pruning
    downstream, and gives the join planner the table's actual size. The table is stored under
    ``create_temp_folder`` and read with ``spark``, which defaults to the session of ``df``.
    Rows are rebalanced on ``partition_by``; set ``gathered`` to skip that shuffle if they are
    already co-located.
    """
    spark = spark or df.sparkSession
    table_path = filesystem.join(create_temp_folder(spark, "step"), "rows")
    if partition_by:
        clustered_df = df if gathered else df.hint("rebalance", *partition_by)
        clustered_df.write.partitionBy(*partition_by).parquet(table_path)
    else:
        df.write.parquet(table_path)
    return spark.read.schema(df.schema).parquet(table_path)


@contextmanager
def short_lived() -> Iterator[None]:
    """Delete the temporary folders and tables created inside the block when it exits.

    Without this, a long-running application would fill the checkpoint folder.
    """
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup))
        yield


class IterationCheckpoint:
    """A checkpoint for iterative algorithms that retains only the latest iteration's table."""

    def __init__(self) -> None:
        self._previous: str | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``, then delete the previous iteration's checkpoint."""
        spark = df.sparkSession
        table_path = filesystem.join(create_temp_folder(spark, "pass"), "rows")
        df.write.parquet(table_path)
        if self._previous:
            fs, previous_path = filesystem.resolve_path(spark, self._previous)
            fs.delete(previous_path, True)
        self._previous = table_path
        return spark.read.schema(df.schema).parquet(table_path)
