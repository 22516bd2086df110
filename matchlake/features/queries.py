"""Feature queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from matchlake.features import fixtures, form, training
from matchlake.scratch import materialize
from matchlake.sources.tables import read_matches, read_table


def form_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven model features for each finished match."""
    return form.form_features(read_matches(spark, data_dir))


def overall_form_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's form before every match, combining home and away matches."""
    return form.compute_overall_form(read_matches(spark, data_dir))


def latest_team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's latest complete home and away form."""
    return form.get_latest_form(
        form.build_model_features(read_matches(spark, data_dir))
    )


def fixture_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model features for each request where both teams have stored form."""
    requests = fixtures.deduplicate_requests(
        read_table(spark, data_dir, "fixture_requests")
    )
    stored_form = materialize(latest_team_form(spark, data_dir))
    return fixtures.with_stored_form(requests.drop("league_code"), stored_form)


def point_in_time_fixture_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each request's form features as of the request time."""
    requests = read_table(spark, data_dir, "fixture_requests")
    return fixtures.get_point_in_time_features(requests, read_matches(spark, data_dir))


def picker_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the teams eligible for prediction in each league, ranked alphabetically."""
    return fixtures.picker_options(read_matches(spark, data_dir))


def candidate_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the home/away pairs eligible for prediction in each competition and season."""
    return fixtures.candidate_fixtures(read_matches(spark, data_dir))


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled examples, with the earliest 80% assigned to the training set."""
    split = training.temporal_split(form.with_form(read_matches(spark, data_dir)))
    return split.tagged().select(
        "row_no",
        "match_id",
        "match_date",
        "league_code",
        *form.FEATURES,
        "label",
        "split"
    )


def approx_split_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the kick-off time cutoff for an 80/20 split of the matches with a result."""
    return training.estimate_split_cutoffs(read_matches(spark, data_dir))
