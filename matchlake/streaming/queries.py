"""Queries that backfill a streaming job from a data directory and return its final table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_seconds

from matchlake.models.classifiers import OutcomeModel
from matchlake.models.predictions import History
from matchlake.scratch import new_scratch_path
from matchlake.sources.tables import read_matches, read_table
from matchlake.streaming import matches, scoring, sessions, trends
from matchlake.streaming.jobs import replay


def incremental_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all snapshots in ``landed_at`` order and return the match table."""
    snapshots = read_table(spark, data_dir, "raw_matches")
    return replay(snapshots, unix_seconds("landed_at"), matches.incremental_ingest)


def stream_live_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all snapshots in ``landed_at`` order and return the standings."""
    snapshots = read_table(spark, data_dir, "raw_matches")
    return replay(snapshots, unix_seconds("landed_at"), matches.live_standings)


def stream_weekly_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all matches in ID order (not date order) and return weekly goals per league."""
    return replay(read_matches(spark, data_dir), col("match_id"), trends.weekly_goals)


def stream_team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all matches in season order and return each team's form."""
    return replay(read_matches(spark, data_dir), col("season"), trends.team_form)


def stream_fetch_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all API responses in arrival order and return the fetch sessions."""
    calls = read_table(spark, data_dir, "api_responses").drop("body")
    return replay(calls, col("response_id"), sessions.fetch_sessions)


def stream_fixture_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload a fitted model, replay all requests through it and return the predictions."""
    history = History.of(read_matches(spark, data_dir))
    model_dir = new_scratch_path(spark, "models")
    history.logistic_model().save(model_dir)
    make_job = partial(
        scoring.fixture_scoring,
        model=OutcomeModel.load(spark, model_dir),
        form=history.form,
    )
    requests = read_table(spark, data_dir, "fixture_requests")
    return replay(requests, unix_seconds("requested_at"), make_job)
