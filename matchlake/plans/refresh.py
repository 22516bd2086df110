"""End-to-end pipeline from API responses to stored reports."""

import logging
import uuid

from pyspark.sql import DataFrame

from matchlake import filesystem
from matchlake.plans.ingest import read_latest_matches
from matchlake.reports.goals import ROUND_ORDER, goals_per_round, top_scorers
from matchlake.reports.outcomes import home_advantage
from matchlake.reports.standings import standings
from matchlake.session import run_concurrently
from matchlake.sources.partitioned import match_table
from matchlake.sources.raw_zone import RawZone
from matchlake.sources.tables import serving_table, store_report

log = logging.getLogger(__name__)

# Report name -> (function that builds the report from the serving table, sort order).
REPORTS = {
    "top_scorers": (top_scorers, ()),
    "home_advantage": (home_advantage, ()),
    "goals_per_round": (goals_per_round, ROUND_ORDER),
    "standings": (lambda matches: standings(matches, ["league_code", "season"]), ()),
}


def full_refresh(
    responses: DataFrame, lake: str, run_id: str | None = None
) -> dict[str, DataFrame]:
    """Refresh the raw, curated, serving and reports layers of ``lake`` and return the reports.

    Each stage is idempotent and reads only the previous stage's stored output. Restarting with the
    same ``run_id`` skips completed stages.
    """
    spark = responses.sparkSession
    raw_zone = RawZone(spark, filesystem.join(lake, "raw"))
    curated = match_table(spark, filesystem.join(lake, "curated"))
    serving = serving_table(spark, filesystem.join(lake, "serving"))
    report_dir = filesystem.join(lake, "reports")

    def write_reports() -> None:
        matches = serving.read()

        def write_report(name: str) -> None:
            build_report, sort_order = REPORTS[name]
            store_report(build_report(matches), report_dir, name, sort_order)

        run_concurrently(spark, write_report, REPORTS)

    stages = {
        "raw": lambda: raw_zone.land(responses),
        "curated": lambda: curated.replace_all(read_latest_matches(raw_zone)),
        "serving": lambda: serving.replace_all(curated.read()),
        "reports": write_reports,
    }
    marker_dir = filesystem.join(lake, "_runs", run_id or uuid.uuid4().hex)
    completed_stages = filesystem.list_directory(spark, marker_dir)
    for stage, run_stage in stages.items():
        if stage in completed_stages:
            log.info("Stage %s had already finished", stage)
            continue
        run_stage()
        filesystem.touch(spark, filesystem.join(marker_dir, stage))
        log.info("Stage %s finished", stage)
    return {
        name: spark.read.parquet(filesystem.join(report_dir, name)) for name in REPORTS
    }
