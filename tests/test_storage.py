"""Test partitioned tables, the raw zone, raw folder scans and shared scratch storage."""

import json
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from matchlake import filesystem
from matchlake.schemas import LONG, RAW_FILES_SCHEMA, STRING, build_schema
from matchlake.scratch import (
    IterationCheckpoint,
    materialize,
    shared_folder,
    short_lived,
)
from matchlake.sources.literals import create_small_df
from matchlake.sources.partitioned import ChangeSet, PartitionedTable, id_range_filter
from matchlake.sources.raw_folder import (
    MalformedSnapshotError,
    read_files,
    restore_files,
    scan_folder,
)
from matchlake.sources.raw_zone import RawZone
from tests.building import entry, write_files, make_response
from tests.comparing import list_data_files, values

STOCK_SCHEMA = build_schema(item=LONG, amount=LONG, shelf=STRING)


@pytest.fixture
def stock_of(spark):
    return lambda *rows: create_small_df(
        spark, [dict(zip(STOCK_SCHEMA.names, row)) for row in rows], STOCK_SCHEMA
    )


@pytest.fixture
def table(spark, tmp_path, stock_of) -> PartitionedTable:
    stock_table = PartitionedTable(spark, str(tmp_path), STOCK_SCHEMA, ["shelf"])
    stock_table.replace_all(stock_of((1, 10, "01"), (2, 20, "02"), (3, 30, None)))
    return stock_table


def content(table: PartitionedTable) -> list[tuple]:
    return values(table.read(), *STOCK_SCHEMA.names)


def one_more(stored) -> ChangeSet:
    item_df = stored.filter("item = 1")
    return ChangeSet(["item"], item_df.withColumn("amount", col("amount") + 1), item_df)


def test_missing_table_reads_as_empty(spark, tmp_path):
    df = PartitionedTable(spark, str(tmp_path / "none"), STOCK_SCHEMA, ["shelf"]).read()
    assert df.schema == STOCK_SCHEMA and df.isEmpty()


def test_replace_partitions_preserves_other_partitions(table, stock_of):
    table.replace_partitions(stock_of((4, 40, "01")))
    assert content(table) == [(2, 20, "02"), (3, 30, None), (4, 40, "01")]


def test_replace_all_removes_stale_partitions(spark, stock_of, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    table = PartitionedTable(spark, str(tmp_path / "stock"), STOCK_SCHEMA, ["shelf"])
    table.replace_all(stock_of((1, 10, "01"), (2, 20, "02")))
    table.replace_all(table.read().filter("item = 2"))
    assert content(table) == [(2, 20, "02")]
    assert [path.name for path in tmp_path.glob("stock/shelf=*")] == ["shelf=02"]
    assert (tmp_path / "notes.txt").exists()


@pytest.mark.parametrize("first_shelf", ['A é/"=%', None])
def test_direct_parquet_read_is_correct_after_partition_is_emptied(
    spark, stock_of, tmp_path, first_shelf
):
    table = PartitionedTable(spark, str(tmp_path), STOCK_SCHEMA, ["shelf"])
    table.replace_all(stock_of((1, 10, first_shelf), (2, 20, "b"), (3, 30, "c")))
    table.update(
        lambda stored: ChangeSet(
            ["item"], stock_of((1, 11, "c")), stored.filter("item = 1")
        )
    )
    table.replace_where(stock_of(), col("shelf") == "b")
    df = spark.read.parquet(table.path)
    assert df.schema == STOCK_SCHEMA and values(df, *STOCK_SCHEMA.names) == [
        (1, 11, "c"),
        (3, 30, "c"),
    ]


def test_update_moves_row_between_partitions_and_back(table, stock_of, tmp_path):
    files_before = list_data_files(tmp_path / "shelf=02")
    table.update(
        lambda stored: ChangeSet(
            ["item"], stock_of((3, 31, "01")), stored.filter("item = 3")
        )
    )
    assert content(table) == [(1, 10, "01"), (2, 20, "02"), (3, 31, "01")]
    table.update(
        lambda stored: ChangeSet(
            ["item"], stock_of((3, 32, None)), stored.filter("item = 3")
        )
    )
    assert content(table) == [(1, 10, "01"), (2, 20, "02"), (3, 32, None)]
    assert list_data_files(tmp_path / "shelf=02") == files_before
    assert not list_data_files(tmp_path / "_staged")


def test_named_update_is_idempotent(table):
    for name in ("first", "first", "second", "first"):
        table.update(one_more, name)
    assert content(table)[0] == (1, 12, "01")


def test_recovers_partition_lost_during_interrupted_update(table, stock_of, stop_at):
    stop_at(PartitionedTable, "_overwrite")
    with pytest.raises(InterruptedError):
        table.update(one_more, "first")
    # Simulate the worst-case interruption: the partition's old rows are already deleted.
    stock_of().drop("shelf").write.mode("overwrite").parquet(f"{table.path}/shelf=01")
    table.update(one_more, "first")
    table.update(one_more, "second")
    assert content(table) == [(1, 12, "01"), (2, 20, "02"), (3, 30, None)]


def test_interrupted_update_does_not_revert_later_overwrite(table, stock_of, stop_at):
    stop_at(PartitionedTable, "_overwrite")
    with pytest.raises(InterruptedError):
        table.update(one_more)
    table.replace_all(stock_of((1, 50, "01")))
    table.update(one_more)
    assert content(table) == [(1, 51, "01")]


def test_raw_zone_preserves_response_payloads(spark, tmp_path, responses_of):
    entries = [
        entry(1, (3.0, 1e-7), ("Élan 𝐀", 'Q"\n'), extra=10**1200),
        None,
        "text",
        [1],
    ]
    body = json.dumps({"matches": entries}, ensure_ascii=False, indent=2)
    zone = RawZone(spark, tmp_path)
    zone.land(responses_of([make_response(1, body=body)]))
    zone.land(responses_of([make_response(2, [entry(2)], competition_id=2)]))

    records = [
        json.loads(line)
        for name in list_data_files(tmp_path)
        for line in (tmp_path / name).read_text(encoding="utf-8").splitlines()
    ]
    stored = {record["response_id"]: record["body"]["matches"] for record in records}
    assert json.dumps(stored[1]) == json.dumps(entries)
    assert values(zone.inventory(), "entries") == [1, 4]
    assert all(
        (tmp_path / folder).is_dir() for folder in values(zone.inventory(), "location")
    )


def test_rerun_overwrites_only_its_own_snapshots(spark, tmp_path, responses_of):
    zone = RawZone(spark, tmp_path)
    first_run = [
        make_response(1, [entry(1)]),
        make_response(2, [entry(2)], competition_id=2),
        make_response(3, [entry(3)], requested_season=2025),
    ]
    rerun = [
        make_response(4, [entry(1), entry(4, status="TIMED")]),
        make_response(5, [entry(2)], competition_id=2, http_status=500),
        make_response(6, [], requested_season=2025),
    ]
    for responses in (first_run, rerun, rerun):
        zone.land(responses_of(responses))
    stored = values(zone.inventory(), "response_id", "entries", "finished")
    assert stored == [(2, 1, 1), (3, 1, 1), (4, 2, 1)]


def test_scan_keeps_duplicates_and_reports_skipped_files(spark, tmp_path):
    files = {
        "raw/PL/2025-03-01/matches.json": [entry(1)],
        "raw/PL/2025-03-02/matches.json": [entry(1)],
        "raw/PL/2025-03-02/notes.txt": "checked",
        "raw/PL/2025-03-03/matches.json": {"matches": []},
        # Intentionally truncated JSON.
        "raw/SA/2025-03-01/matches.json": '[{"id": 2',
    }
    folder = write_files(tmp_path / "with space", files)
    scan = scan_folder(spark, folder)
    assert values(scan.entries, "match_id") == [1, 1]
    assert values(scan.skipped, "verdict") == ["malformed", "not_array", "not_json"]
    with pytest.raises(MalformedSnapshotError, match="raw/SA/2025-03-01/matches.json"):
        scan_folder(spark, folder, strict=True)
    assert (
        scan_folder(spark, folder, strict=True, leagues=["PL", "PD"]).entries.count()
        == 2
    )


def test_scan_reports_zero_byte_files(spark, tmp_path):
    folder = write_files(tmp_path, {"raw/PL/a.json": [entry(1)], "raw/PL/done.txt": ""})
    assert scan_folder(spark, folder, strict=True).entries.count() == 1
    skipped_df = scan_folder(
        spark, write_files(tmp_path, {"raw/PL/b.json": ""})
    ).skipped
    assert values(skipped_df, "object_key", "verdict") == [
        ("raw/PL/b.json", "malformed"),
        ("raw/PL/done.txt", "not_json"),
    ]
    with pytest.raises(MalformedSnapshotError, match="raw/PL/b.json"):
        scan_folder(spark, folder, strict=True)


@pytest.mark.parametrize("leagues", [None, ["PL"]])
def test_scan_loads_hidden_files_once(spark, tmp_path, leagues):
    keys = [
        f"raw/PL/{name}.json" for name in (".e", "_backfill/c", "_d", "_k=1/f", "a")
    ]
    folder = write_files(tmp_path / "_my files", dict.fromkeys(keys, [entry(1)]))
    assert (
        values(scan_folder(spark, folder, leagues=leagues).entries, "object_key")
        == keys
    )


def test_advance_deletes_previous_checkpoint(spark):
    checkpoint = IterationCheckpoint()
    first_df = checkpoint.advance(spark.range(3))
    first_file, *_ = first_df.inputFiles()
    assert values(checkpoint.advance(first_df.selectExpr("id + 1 AS id")), "id") == [
        1,
        2,
        3,
    ]
    assert not filesystem.exists(spark, first_file)


@pytest.mark.parametrize("name", ["", "missing"])
def test_scan_of_empty_or_missing_folder_returns_no_rows(spark, tmp_path, name):
    entries_df = scan_folder(spark, str(tmp_path / name)).entries
    assert entries_df.isEmpty() and {"object_key", "match_id", "payload"} <= set(
        entries_df.columns
    )


def test_restore_files_prevents_path_traversal_and_round_trips_keys(spark, tmp_path):
    keys = sorted(
        ["../up.json", "/rooted", "a//b", "_x/.y", "c d+e%41:é*", "f._COPYING_", "g/"]
    )
    files_df = create_small_df(
        spark, [{"object_key": key, "body": key} for key in keys], RAW_FILES_SCHEMA
    )
    folder = restore_files(files_df, str(tmp_path / "in here"))
    assert [path.name for path in tmp_path.iterdir()] == ["in here"]
    assert values(read_files(spark, folder), "object_key", "body") == list(
        zip(keys, keys)
    )


def test_short_lived_deletes_only_tables_created_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with short_lived():
        temp_file, *_ = materialize(outer_df).inputFiles()
        assert filesystem.exists(spark, temp_file)
    assert not filesystem.exists(spark, temp_file)
    assert outer_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_fake_session(master: str, checkpoint_dir: str | None):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
        )

    assert (
        shared_folder(make_fake_session("yarn", "hdfs:///shared")) == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_fake_session("yarn", None))


@pytest.mark.parametrize(
    ("items", "n_read"),
    [
        ([750], 500),
        ([*range(20), *range(2_980, 3_000)], 1_000),
        (range(900, 1_200), 1_000),
        ([7, *range(2_600, 3_000)], 1_000),
    ],
)
def test_id_range_filter_skips_out_of_range_files(
    spark, stock_of, tmp_path, items, n_read
):
    table = PartitionedTable(
        spark, str(tmp_path / "stock"), STOCK_SCHEMA, ["shelf"], ["item"]
    )
    table.replace_all(
        stock_of(*[(item, 1, f"shelf {item // 500}") for item in range(3_000)])
    )
    df = table.read().filter(
        id_range_filter(stock_of(*[(item,) for item in items]), "item")
    )
    assert sorted(row.item for row in df.collect()) == list(items)
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == n_read


@pytest.mark.parametrize("items", [[], [-(2**63), -1, 0, 2**63 - 1]])
def test_id_range_filter_handles_null_and_boundary_ids(stock_of, items):
    df = stock_of((None,), *[(item,) for item in items])
    assert (
        sorted(row.item for row in df.filter(id_range_filter(df, "item")).collect())
        == items
    )
