"""Shared pytest fixtures, including the Spark session and test data directories."""

import os
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from matchlake.operators.sizing import MAX_GROUP_ROWS
from matchlake.schemas import API_RESPONSES_SCHEMA, MATCHES_SCHEMA, RAW_MATCHES_SCHEMA
from matchlake.session import build_session
from matchlake.sources.literals import create_small_df
from tests import awkward


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.driver.memory": "4g",
            # Use a zone far from UTC that observes DST to expose time zone dependencies.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            # Test jobs are too short to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            # Reduce fixed per-job overhead, which dominates when running thousands of tiny jobs.
            "spark.buffer.pageSize": "1m",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the smallest sample dataset, or skip if ``TEST_DATA_DIR`` is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample data")
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Create a data directory with nulls, duplicates, ties, hot keys and malformed JSON."""
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def max_group_rows(spark):
    """Yield a function that lowers the group size limit for one test, so small groups get split."""
    yield lambda limit: spark.conf.set(MAX_GROUP_ROWS, limit)
    spark.conf.unset(MAX_GROUP_ROWS)


@pytest.fixture(scope="session")
def matches_of(spark):
    """Return a factory that builds a matches DataFrame from rows."""
    return lambda rows: create_small_df(spark, rows, MATCHES_SCHEMA)


@pytest.fixture(scope="session")
def raw_of(spark):
    """Return a factory that builds a raw matches DataFrame from rows."""
    return lambda rows: create_small_df(spark, rows, RAW_MATCHES_SCHEMA)


@pytest.fixture(scope="session")
def responses_of(spark):
    """Return a factory that builds an API responses DataFrame from rows."""
    return lambda rows: create_small_df(spark, rows, API_RESPONSES_SCHEMA)


@pytest.fixture
def stop_at(monkeypatch):
    """Return a function that patches a method to fail on its nth call only, simulating a crash."""

    def inject_failure(target, method_name: str, call: int = 1) -> None:
        original = getattr(target, method_name)
        call_counter = count(1)

        def fail_on_nth_call(*args, **kwargs):
            if next(call_counter) == call:
                raise InterruptedError("stopped for the test")
            return original(*args, **kwargs)

        monkeypatch.setattr(target, method_name, fail_on_nth_call)

    return inject_failure


@pytest.fixture
def staged_plans(monkeypatch) -> list[str]:
    """Capture the physical plans of staged table writes during a test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        if "_staged" in path and path.endswith("rows"):
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans
