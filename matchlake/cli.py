"""Football match analytics on Spark. Every folder may be any URI that Spark can reach."""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from matchlake import schemas
from matchlake.features.form import get_latest_form, build_model_features
from matchlake.models.classifiers import OutcomeModel
from matchlake.plans import daily, export, ingest, merge, refresh, statements, training
from matchlake.scratch import materialize
from matchlake.session import build_session
from matchlake.sources.partitioned import match_table
from matchlake.sources.tables import read_matches, read_table, store_report
from matchlake.streaming import matches, scoring, sessions, trends
from matchlake.streaming.jobs import read_arrivals

Arguments = argparse.Namespace

# The streaming jobs that need nothing but their input, and the schema of that input.
STREAMS = {
    "matches": (matches.incremental_ingest, schemas.RAW_MATCHES_SCHEMA),
    "standings": (matches.live_standings, schemas.RAW_MATCHES_SCHEMA),
    "weekly-goals": (trends.weekly_goals, schemas.MATCHES_SCHEMA),
    "team-form": (trends.team_form, schemas.MATCHES_SCHEMA),
    "fetch-sessions": (sessions.fetch_sessions, schemas.API_RESPONSES_SCHEMA),
}

_PACKAGES = (
    "curation features models plans quality ratings reports sources streaming".split()
)

# The folders that commands ask for.
_FOLDERS = {
    "data": "folder of input tables, each named TABLE.parquet",
    "lake": "folder of the raw and curated layers",
    "files": "folder that holds raw/LEAGUE/DAY/*.json",
    "table": "match table laid out by league and season",
    "inbox": "folder in which Parquet files arrive",
    "model": "folder of a saved model",
    "output": "folder to write to",
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of the ``queries`` modules for match data, by name."""
    modules = [
        importlib.import_module(f"matchlake.{package}.queries") for package in _PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named query, and store its result if an output folder is given."""
    query = discover_queries()[args.name]
    result = query(
        spark,
        args.data,
        **{name: getattr(args, name) for name in _get_query_options(query)},
    )
    return store_report(result, args.store, args.name) if args.store else result


def _get_query_options(query: Callable) -> dict[str, inspect.Parameter]:
    """A query's parameters besides the session and the data folder."""
    return dict(list(inspect.signature(query).parameters.items())[2:])


def _add_option(parser: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    """Offer a query's parameter as an option, read according to its annotation."""
    kind = option.annotation
    if isinstance(kind, UnionType):
        kind = get_args(kind)[0]
    if kind is bool:
        reading = {"action": "store_true"}
    elif get_origin(kind) is list:
        reading = {"type": get_args(kind)[0], "nargs": "+"}
    else:
        reading = {"type": date.fromisoformat if kind is date else kind}
    # --output is where the command stores the result, so a job's own folder needs another name.
    flag = (
        "--job-output"
        if option.name == "output"
        else f"--{option.name.replace('_', '-')}"
    )
    parser.add_argument(flag, dest=option.name, default=option.default, **reading)


def _sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run SQL over the view "matches", and store the result if an output folder is given."""
    table = read_matches(spark, args.data)
    statement = args.file or args.text
    if not args.output:
        return statements.run_sql(table, statement)
    execution_id = statements.execute_report(table, statement, args.output)
    print(f"Execution id: {execution_id}")
    return statements.fetch_result(spark, args.output, execution_id)


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Land provider responses and publish the clean match table."""
    responses = read_table(spark, args.data, "api_responses")
    ingest.ingest_seasons(responses, args.lake, args.seasons, args.leagues)


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Run the whole chain from provider responses to stored reports."""
    refresh.full_refresh(
        read_table(spark, args.data, "api_responses"), args.lake, args.run_id
    )


def _build(spark: SparkSession, args: Arguments) -> None:
    """Turn snapshot files into the typed match table, one row per entry."""
    export.build_curated_table(spark, args.files, args.lake, args.strict)


def _export(spark: SparkSession, args: Arguments) -> None:
    """Export the clean serving table from snapshot files."""
    export.export_serving_table(spark, args.files, args.output, args.strict)


def _daily(spark: SparkSession, args: Arguments) -> None:
    """File the previous day's matches, for one run day, a range of them or all."""
    raw = read_table(spark, args.data, "raw_matches")
    daily.ingest_days(raw, args.lake, args.day, args.through)


def _upsert(spark: SparkSession, args: Arguments) -> None:
    """Merge raw snapshots into a match table."""
    raw = read_table(spark, args.data, "raw_matches")
    merge.upsert_matches(match_table(spark, args.table), raw)


def _reload(spark: SparkSession, args: Arguments) -> None:
    """Rebuild one season of a match table from raw snapshots."""
    raw = read_table(spark, args.data, "raw_matches")
    merge.reload_season(match_table(spark, args.table), raw, args.season)


def _train(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train and save one league's outcome model from raw snapshots, parsed or as files."""
    if args.files:
        arguments = args.files, args.league, args.model, args.strict
        return training.train_league_from_files(spark, *arguments).report
    raw = read_table(spark, args.data, "raw_matches")
    return training.train_league(raw, args.league, args.model).report


def _stream(spark: SparkSession, args: Arguments) -> DataFrame:
    """Let a streaming job take in what has arrived since its last run."""
    make_job, schema = STREAMS[args.job]
    job = make_job(
        read_arrivals(spark, args.inbox, schema, args.files_per_batch), args.output
    )
    job.catch_up()
    return job.read()


def _answer(spark: SparkSession, args: Arguments) -> DataFrame:
    """Answer the prediction requests that have arrived since the last run."""
    form = materialize(
        get_latest_form(build_model_features(read_matches(spark, args.data)))
    )
    requests = read_arrivals(spark, args.inbox, schemas.FIXTURE_REQUESTS_SCHEMA)
    job = scoring.fixture_scoring(
        requests, args.output, OutcomeModel.load(spark, args.model), form
    )
    job.catch_up()
    return job.read()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="matchlake", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the submitting environment's"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the named queries.")

    def command(run: Callable, *folders: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        for folder in folders:
            added.add_argument(f"--{folder}", required=True, help=_FOLDERS[folder])
        return added

    names = command(_query).add_subparsers(dest="name", required=True, metavar="NAME")
    for name, function in sorted(discover_queries().items()):
        query = names.add_parser(name, description=inspect.getdoc(function))
        query.add_argument("--data", required=True, help=_FOLDERS["data"])
        query.add_argument(
            "--output", dest="store", metavar="OUTPUT", help=_FOLDERS["output"]
        )
        for option in _get_query_options(function).values():
            _add_option(query, option)

    sql = command(_sql, "data")
    statement = sql.add_mutually_exclusive_group(required=True)
    statement.add_argument("--text", help="the statement")
    statement.add_argument(
        "--file", type=Path, help="a local file that holds the statement"
    )
    sql.add_argument("--output", help=_FOLDERS["output"])

    ingestion = command(_ingest, "data", "lake")
    ingestion.add_argument("--seasons", type=int, nargs="+", help="default: all")
    ingestion.add_argument("--leagues", nargs="+", help="default: all")
    command(_refresh, "data", "lake").add_argument(
        "--run-id", help="repeat it to resume a run"
    )
    train = command(_train, "model")
    train.add_argument("--league", default="PL")
    source = train.add_mutually_exclusive_group(required=True)
    for folder in ("data", "files"):
        source.add_argument(f"--{folder}", help=_FOLDERS[folder])
    builds = command(_build, "files", "lake"), command(_export, "files", "output")
    for from_files in (train, *builds):
        from_files.add_argument(
            "--strict", action="store_true", help="fail on malformed JSON"
        )

    days = command(_daily, "data", "lake")
    days.add_argument(
        "--day", type=date.fromisoformat, help="the first or only run day"
    )
    days.add_argument("--through", type=date.fromisoformat, help="the last run day")
    command(_upsert, "data", "table")
    command(_reload, "data", "table").add_argument("--season", type=int, required=True)

    stream = command(_stream, "inbox", "output")
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument("--files-per-batch", type=int)
    command(_answer, "inbox", "data", "model", "output")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Jobs log their summaries, and results are shown in part."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in sorted(discover_queries().items()):
            print(f"{name:28}{inspect.getdoc(query)}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("matchlake").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    result = args.run(spark, args)
    if result is not None:
        result.show(truncate=40)
