"""Jobs that build match tables from a folder of snapshot files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from matchlake import filesystem
from matchlake.curation.normalize import normalize_entries
from matchlake.curation.validate import filter_valid_matches
from matchlake.curation.versions import get_latest_valid_records
from matchlake.plans.results import JobResult, collect_and_log_summary
from matchlake.quality.serving import dataset_counts
from matchlake.sources.entries import explode_entries
from matchlake.sources.partitioned import match_table
from matchlake.sources.raw_folder import scan_folder
from matchlake.sources.tables import serving_table

# Version ordering for entries of the same match: greater values are newer. A file outside a date
# folder has no run date and counts as oldest.
FILE_VERSION_COLUMNS = ("run_date", "object_key", "entry_no")


def file_matches(
    spark: SparkSession,
    raw_folder: str,
    strict: bool,
    leagues: Sequence[str] | None = None,
) -> DataFrame:
    """Read one typed row per entry from the files of ``leagues`` (default: all leagues)."""

    def parse_matches(files: DataFrame) -> DataFrame:
        entries = explode_entries(files, keep_empty=True)
        return normalize_entries(entries, [*FILE_VERSION_COLUMNS, "verdict"])

    return scan_folder(spark, raw_folder, strict, leagues, parse_matches).entries


def build_curated_table(
    spark: SparkSession, raw_folder: str, lake_path: str, strict: bool = False
) -> JobResult:
    """Write all entries to ``lake_path``/curated as typed rows, keeping duplicate and invalid ones.

    Only the league and season partitions present in the input are overwritten. Empty input raises
    an error, as does a malformed file with ``strict``. The summary counts rows with and without a
    score.
    """
    matches = file_matches(spark, raw_folder, strict)
    if matches.isEmpty():
        raise ValueError(
            f"Refusing to write an empty table: no entries under {raw_folder}"
        )
    curated = match_table(spark, filesystem.join(lake_path, "curated"))
    curated.replace_partitions(matches)
    return JobResult(
        curated.read(), collect_and_log_summary("Built", dataset_counts(matches))
    )


def export_serving_table(
    spark: SparkSession, raw_folder: str, output_folder: str, strict: bool = False
) -> JobResult:
    """Export the latest valid version of each stored match, overwriting the previous export.

    Leagues without data are omitted. If no league has data, the job fails and leaves the previous
    export intact. The summary counts matches per league and overall. Any report or model can use
    ``output_folder`` as its data folder.
    """
    matches = file_matches(spark, raw_folder, strict)
    if filter_valid_matches(matches).isEmpty():
        raise ValueError(
            f"Nothing to export: no league has a valid match under {raw_folder}"
        )
    serving = serving_table(spark, output_folder)
    serving.replace_all(get_latest_valid_records(matches, FILE_VERSION_COLUMNS))
    exported_df = serving.read()
    return JobResult(
        exported_df, collect_and_log_summary("Exported", dataset_counts(exported_df))
    )
