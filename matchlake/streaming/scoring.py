"""Score a stream of prediction requests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from matchlake import filesystem
from matchlake.features.fixtures import FIXTURE_KEYS, with_stored_form
from matchlake.models.classifiers import PROBABILITIES, OutcomeModel
from matchlake.schemas import BOOLEAN, DOUBLE, INT, LONG, STRING, build_schema
from matchlake.scratch import materialize
from matchlake.sources.partitioned import ChangeSet, PartitionedTable, hash_bucket
from matchlake.streaming.jobs import N_BUCKETS, StreamJob

_SCORED_REQUESTS_SCHEMA = build_schema(
    build_schema(
        request_id=LONG, scored=BOOLEAN, **dict.fromkeys(PROBABILITIES, DOUBLE)
    ),
    predicted=STRING,
    bucket=INT,
)


def fixture_scoring(
    requests: DataFrame,
    folder: str,
    model: OutcomeModel,
    form: DataFrame,
    n_buckets: int = N_BUCKETS,
) -> StreamJob:
    """Score each request once with ``model`` and stored ``form``, writing to ``folder``/answers.

    ``scored`` is false if either team has no form for its side. Requests are deduplicated against
    the output table, so duplicates are detected however late they arrive. The table is hashed into
    ``n_buckets`` buckets by request ID, and a batch accesses only the buckets for its requests.
    """
    spark = requests.sparkSession
    table = PartitionedTable(
        spark, filesystem.join(folder, "answers"), _SCORED_REQUESTS_SCHEMA, ["bucket"]
    )
    bucket = hash_bucket(n_buckets, "request_id")

    def score_new_requests(batch_df: DataFrame, existing_df: DataFrame) -> ChangeSet:
        incoming_df = materialize(
            batch_df.distinct().withColumn("bucket", bucket), spark=spark
        )
        processed_df = existing_df.filter(table.in_partitions_of(incoming_df))
        new_requests_df = incoming_df.join(processed_df, "request_id", "left_anti")
        scored_df = model.score(
            with_stored_form(new_requests_df, form, keep_unknown=True)
        )
        added_df = materialize(scored_df.withColumn("scored", isnotnull("predicted")))
        return ChangeSet(["request_id"], added_df, removed=added_df.limit(0))

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        table.update(
            lambda existing_df: score_new_requests(batch_df, existing_df), batch_name
        )

    fixtures_df = requests.select("request_id", *FIXTURE_KEYS)
    return StreamJob(
        fixtures_df, folder, process_batch, lambda: table.read().drop("bucket")
    )
