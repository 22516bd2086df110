"""Train one league's model directly from raw snapshots."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from matchlake.curation.versions import get_current_matches
from matchlake.features.form import build_model_features
from matchlake.features.training import NotEnoughDataError, temporal_split
from matchlake.models.selection import train_and_select_best, with_baseline_gain
from matchlake.plans.export import file_matches
from matchlake.schemas import MATCH_COLUMNS
from matchlake.scratch import materialize
from matchlake.sources.tables import store_report

_REPORT_COLUMNS = (
    "league_code",
    "n_finished",
    "n_train",
    "n_test",
    "baseline",
    "test_baseline",
    "model",
    "accuracy",
    "gain",
)


class TrainingResult(NamedTuple):
    """The best model's saved path and evaluation results."""

    model_path: str
    report: DataFrame
    confusion_matrix: DataFrame


def train_league(raw: DataFrame, league_code: str, model_dir: str) -> TrainingResult:
    """Fit both classifiers on a league's current matches and save the better one.

    The confusion matrix is saved alongside the model. Raises ``NotEnoughDataError`` if there is
    insufficient data.
    """
    current_matches = get_current_matches(raw).filter(col("league_code") == league_code)
    matches = materialize(current_matches.select(*MATCH_COLUMNS))
    if matches.isEmpty():
        raise NotEnoughDataError(
            f"The snapshots hold no valid match of league {league_code}"
        )
    return _train(matches, league_code, model_dir)


def train_league_from_files(
    spark: SparkSession,
    raw_dir: str,
    league_code: str,
    model_dir: str,
    strict: bool = False,
) -> TrainingResult:
    """Train like ``train_league``, but on every entry in the league's snapshot files as stored.

    Invalid and duplicate entries are included, and the total is reported as ``n_entries``. Other
    leagues' directories are never listed. With ``strict``, a malformed file raises an error.
    """
    matches = file_matches(spark, raw_dir, strict, [league_code]).select(*MATCH_COLUMNS)
    if not (n_entries := matches.count()):
        raise NotEnoughDataError(f"{raw_dir} holds no entry of league {league_code}")
    result = _train(matches, league_code, model_dir)
    count_col = lit(n_entries).cast("bigint").alias("n_entries")
    return result._replace(
        report=result.report.select(_REPORT_COLUMNS[0], count_col, *_REPORT_COLUMNS[1:])
    )


def _train(matches: DataFrame, league_code: str, model_dir: str) -> TrainingResult:
    best = train_and_select_best(temporal_split(build_model_features(matches)))
    report = with_baseline_gain(
        matches, [{"league_code": league_code, **best.metrics()}]
    )
    return TrainingResult(
        best.model.save(model_dir),
        report.select(*_REPORT_COLUMNS),
        store_report(best.confusion_matrix(), model_dir, "confusion_matrix"),
    )
