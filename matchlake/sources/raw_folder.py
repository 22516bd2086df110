"""Folders of snapshot files: ``raw/{league_code}/{day}/*.json``, each a JSON array of matches."""

import logging
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    isnull,
    lit,
    nullif,
    regexp_extract,
    replace,
    substr,
    try_url_decode,
    when,
)

from matchlake import filesystem
from matchlake.functions.documents import with_entries
from matchlake.schemas import STRING, build_schema
from matchlake.scratch import materialize, create_temp_folder
from matchlake.session import apply_defaults
from matchlake.sources.entries import explode_payloads
from matchlake.sources.literals import create_empty_df, create_small_df

log = logging.getLogger(__name__)

LOADED = "loaded"
MALFORMED = "malformed"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_FILE_BODY_SCHEMA = build_schema(object_key=STRING, body=STRING)

# Paths that Spark treats as metadata files or in-progress copies.
_HIDDEN_PATH_PATTERN = r"(?<![^/])[._]|\._COPYING_(?![^/])"


class MalformedSnapshotError(ValueError):
    """Raised when a strict scan finds a snapshot file with malformed JSON."""


class RawScan(NamedTuple):
    """The result of scanning a raw folder."""

    entries: DataFrame
    skipped: DataFrame
    """``object_key``, ``league_code`` and ``verdict`` of files that were read but not loaded."""


def restore_files(files: DataFrame, folder: str | None = None) -> str:
    """Write each row's ``body`` to a file named by ``object_key`` and return the output folder.

    ``folder`` defaults to a temporary folder on shared storage. Spark's writers generate their own
    file names, so tasks write directly to the filesystem. Each file is written under a temporary
    name and renamed once complete, which makes task failures and retries safe.
    """
    spark = files.sparkSession
    folder = folder or create_temp_folder(spark, "files")
    uri = _arrow_uri(spark, folder)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = arrow_fs.FileSystem.from_uri(uri)
        temp_name = f".{uuid.uuid4().hex}"
        for batch in batches:
            for key, body in zip(batch["object_key"], batch["body"]):
                path = f"{root}/{_escape_key(key.as_py())}"
                parent = path.rpartition("/")[0]
                fs.create_dir(parent)
                with fs.open_output_stream(f"{parent}/{temp_name}") as file:
                    file.write(body.as_buffer())
                fs.move(f"{parent}/{temp_name}", path)
            yield batch.select(["object_key"])

    written_df = files.select("object_key", "body").mapInArrow(
        write_files, "object_key string"
    )
    written_df.write.format("noop").mode("append").save()
    return folder


def _arrow_uri(spark: SparkSession, folder: str) -> str:
    return quote(
        re.sub(r"^s3[an]:", "s3:", filesystem.qualify_path(spark, folder)), safe="/:@"
    )


def _escape_key(key: str) -> str:
    """Percent-encode characters that would allow path traversal or hide the file from Spark."""
    return re.sub(
        r"(?<![^/])[._/]|[_/]$", lambda match: f"%{ord(match[0]):02X}", quote(key)
    )


def read_files(
    spark: SparkSession, folder: str, subdirs: Sequence[str] = ("",)
) -> DataFrame:
    """Read every file under ``subdirs`` into ``object_key`` (its relative path) and ``body``.

    Percent-encoded paths are decoded, and a missing folder is treated as empty.
    """
    apply_defaults(spark)
    subdirs = [
        name
        for name in subdirs
        if filesystem.exists(spark, filesystem.join(folder, name))
    ]
    if not subdirs:
        return create_empty_df(spark, _FILE_BODY_SCHEMA)
    reader = spark.read.schema(_BINARY_FILE_SCHEMA).option("recursiveFileLookup", True)
    prefix = filesystem.join(filesystem.qualify_path(spark, folder), "")
    visible_df = reader.load(
        [filesystem.join(folder, name) for name in subdirs], "binaryFile"
    ).select(
        substr("path", lit(len(prefix) + 1)).alias("object_key"),
        col("content").cast("string").alias("body"),
    )
    key = col("object_key")
    files = visible_df.filter(~key.rlike(_HIDDEN_PATH_PATTERN)).union(
        _find_skipped_files(spark, folder, subdirs)
    )
    decoded_key = try_url_decode(replace(key, lit("+"), lit("%2B")))
    return files.withColumn("object_key", coalesce(decoded_key, key))


def _find_skipped_files(
    spark: SparkSession, folder: str, subdirs: Sequence[str]
) -> DataFrame:
    """Read the hidden and zero-byte files that Spark's reader skips.

    The listing runs on executors, distributed over the immediate children of ``subdirs``.
    """
    uri = _arrow_uri(spark, folder)
    child_paths = [
        {"path": filesystem.join(name, entry).lstrip("/")}
        for name in subdirs
        for entry in filesystem.list_directory(spark, filesystem.join(folder, name))
    ]

    def scan_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = arrow_fs.FileSystem.from_uri(uri)
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            listing = [fs.get_file_info(f"{root}/{path}")]
            if not listing[0].is_file:
                listing = fs.get_file_info(
                    arrow_fs.FileSelector(listing[0].path, recursive=True)
                )
            for file in listing:
                key = file.path[len(root) + 1 :]
                if file.is_file and (
                    not file.size or re.search(_HIDDEN_PATH_PATTERN, key)
                ):
                    with fs.open_input_file(file.path) as source:
                        body = source.read().decode(errors="replace")
                    yield pa.record_batch({"object_key": [key], "body": [body]})

    return create_small_df(spark, child_paths, build_schema(path=STRING)).mapInArrow(
        scan_paths, _FILE_BODY_SCHEMA
    )


def classify_files(files: DataFrame) -> DataFrame:
    """Add each file's ``league_code``, ``run_date``, ``verdict`` and the ``entries`` to load.

    ``verdict`` is the first match among 'outside' (not under a league folder), 'not_json',
    'malformed', 'not_array', 'empty_array' and 'loaded'. ``run_date`` is null unless the folder
    directly under the league is a date. Only JSON files under a league keep their body and are
    parsed.
    """

    def extract_from_key(pattern: str) -> Column:
        return nullif(regexp_extract("object_key", pattern, 1), lit(""))

    league = extract_from_key(r"\Araw/([^/]+)/")
    run_date = extract_from_key(r"\Araw/[^/]+/((?!0000)\d{4}-\d\d-\d\d)/").try_cast(
        "date"
    )
    is_json = col("object_key").endswith(".json")
    body = when(league.isNotNull() & is_json, col("body"))
    verdict = (
        when(isnull("league_code"), "outside")
        .when(~is_json, "not_json")
        .when(~col("well_formed"), MALFORMED)
        .when(isnull("entries"), "not_array")
        .when(array_size("entries") == 0, "empty_array")
        .otherwise(LOADED)
    )
    parsed_df = with_entries(
        files.withColumns({"league_code": league, "run_date": run_date, "body": body})
    )
    return parsed_df.withColumn("verdict", verdict).drop("well_formed")


def payload_rows(files: DataFrame) -> DataFrame:
    """Explode classified files into one row per entry with its id, status and JSON payload."""
    return explode_payloads(files.drop("reread"), keep_empty=True)


def scan_folder(
    spark: SparkSession,
    folder: str,
    strict: bool = False,
    leagues: Sequence[str] | None = None,
    explode_fn: Callable[[DataFrame], DataFrame] = payload_rows,
) -> RawScan:
    """Read every snapshot under ``folder``/raw into rows tagged with league, run date and file.

    Each file is opened once. If ``leagues`` is given, only their folders are listed. Files that
    cannot be loaded are logged and skipped, but malformed JSON raises an error in ``strict`` mode.
    ``explode_fn`` converts classified files to rows, and must emit one row for a file without
    entries.
    """
    subdirs = ["raw"] if leagues is None else [f"raw/{league}" for league in leagues]
    scanned_df = materialize(
        explode_fn(classify_files(read_files(spark, folder, subdirs)))
    )
    is_loaded = col("verdict") == LOADED
    skipped_df = scanned_df.filter(~is_loaded).select(
        "object_key", "league_code", "verdict"
    )
    counts = skipped_df.groupBy("verdict").agg(count("*"), F.min("object_key"))
    for verdict, n_files, example in counts.collect():
        if strict and verdict == MALFORMED:
            raise MalformedSnapshotError(
                f"{n_files} malformed JSON file(s), such as {example}"
            )
        log.info("Skipped %d file(s) as %s, such as %s", n_files, verdict, example)
    return RawScan(scanned_df.filter(is_loaded).drop("verdict"), skipped_df)
