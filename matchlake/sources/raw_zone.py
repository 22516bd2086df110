"""The raw zone: daily API responses, stored as the provider sent them.

Data is partitioned by league, requested season and run date. Each line of a file is one
competition's snapshot: a JSON object with the call metadata and the response under ``body``.
Competitions share files, so the file count scales with data volume, and large files are splittable.
"""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    concat_ws,
    from_json,
    isnull,
    length,
    lit,
    regexp_replace,
    rtrim,
    struct,
    substr,
    substring_index,
    to_json,
)

from matchlake.functions.documents import printed_at
from matchlake.functions.matches import FINISHED
from matchlake.schemas import DATE, LONG, STRING, TIMESTAMP, build_schema
from matchlake.scratch import materialize
from matchlake.sources.entries import explode_entries
from matchlake.sources.partitioned import ChangeSet, PartitionedTable
from matchlake.sources.responses import (
    CALL_ORDER,
    FETCH_KEYS,
    latest_snapshots,
    with_matches,
)

# Columns that order the entries for one match; the highest values identify the latest version.
ENTRY_VERSION_COLUMNS = ("run_date", "fetched_at", "response_id", "entry_no")

_PARTITION_SCHEMA = build_schema(
    league_code=STRING, requested_season=LONG, run_date=DATE
)
_PARTITION_COLUMNS = tuple(_PARTITION_SCHEMA.names)
_CALL_SCHEMA = build_schema(competition_id=LONG, response_id=LONG, fetched_at=TIMESTAMP)
_SNAPSHOT_SCHEMA = build_schema(_PARTITION_SCHEMA, _CALL_SCHEMA, body=STRING)
_BODY_FIELD_PREFIX = ',"body":'


class _SnapshotTable(PartitionedTable):
    def _load(self) -> DataFrame:
        """Extract the body from each line verbatim, parsing only the metadata that precedes it."""
        lines = self.spark.read.schema(
            build_schema(_PARTITION_SCHEMA, value=STRING)
        ).text(self.path)
        header = substring_index("value", _BODY_FIELD_PREFIX, 1)
        metadata = from_json(
            concat(header, lit("}")), _CALL_SCHEMA, {"mode": "FAILFAST"}
        )
        body_start = length(header) + len(_BODY_FIELD_PREFIX) + 1
        body = substr("value", body_start, length("value") - body_start)
        return lines.select(
            *_PARTITION_COLUMNS, metadata.alias("call"), body.alias("body")
        ).select("*", "call.*")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        """Embed each body as raw JSON; a JSON writer would quote it or reformat its numbers."""
        metadata = to_json(
            struct(*_CALL_SCHEMA.names),
            {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"},
        )
        # In valid JSON, line breaks only occur as whitespace, so they are safe to replace.
        body = regexp_replace("body", r"[\r\n]", " ")
        line = concat(
            rtrim(metadata, lit("}")), lit(_BODY_FIELD_PREFIX), body, lit("}")
        )
        return (
            df.withColumn("value", line)
            .drop(*_CALL_SCHEMA.names, "body")
            .write.format("text")
        )


class RawZone:
    """Reads and writes the raw snapshots stored under one path."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = _SnapshotTable(
            spark, str(path), _SNAPSHOT_SCHEMA, _PARTITION_COLUMNS
        )

    def land(self, responses: DataFrame) -> None:
        """Upsert the latest valid response for each fetch key.

        Failed, malformed and empty responses are skipped, as are late-arriving responses older
        than the stored snapshot for the same key. Other snapshots are unchanged.
        """

        def build_change_set(existing_df: DataFrame) -> ChangeSet:
            snapshots = latest_snapshots(responses).select(*_SNAPSHOT_SCHEMA.names)
            if self._table.exists():
                incoming_df = materialize(snapshots)
                version = struct(*CALL_ORDER)
                pruned_df = existing_df.filter(
                    self._table.in_partitions_of(incoming_df)
                )
                stored_versions = materialize(
                    pruned_df.select(*FETCH_KEYS, version.alias("stored_call"))
                )
                is_latest = isnull("stored_call") | (version >= col("stored_call"))
                snapshots = incoming_df.join(
                    stored_versions, list(FETCH_KEYS), "left"
                ).filter(is_latest)
            return ChangeSet(FETCH_KEYS, added=snapshots, removed=snapshots)

        self._table.update(build_change_set)

    def entries(self) -> DataFrame:
        """Return one row per entry of every snapshot, with the entry as a variant."""
        return explode_entries(with_matches(self._table.read()))

    def inventory(self) -> DataFrame:
        """Return one row per snapshot with its entry counts and relative partition path."""
        finished = F.filter(
            "entries", lambda entry: printed_at(entry, "$.status") == FINISHED
        )
        path_segments = [concat_ws("=", lit(name), name) for name in _PARTITION_COLUMNS]
        return with_matches(self._table.read()).select(
            *FETCH_KEYS,
            "response_id",
            array_size("entries").cast("bigint").alias("entries"),
            array_size(finished).cast("bigint").alias("finished"),
            concat_ws("/", *path_segments).alias("location"),
        )
