"""Test the array, text and shuffle helpers against plain Python equivalents."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import fs
from pyspark import SparkFiles

from matchlake import filesystem
from matchlake.llm import arrays, hash_arrays, shards
from matchlake.llm.hash_arrays import ShardedHashTable
from matchlake.llm.sampling import sample_per_label
from matchlake.llm.steps import stored, stores_result
from matchlake.llm.texts import TextBuffer, normalize_texts
from tests.llm import brute_force
from tests.llm.building import to_multiset

deterministic_settings = settings(deadline=None, derandomize=True, database=None)
texts = st.lists(st.none() | st.text("aB é字\0\n\t\x1c-", max_size=40), max_size=6)


@deterministic_settings
@given(texts)
def test_text_buffer_splits_words_and_hashes_their_bytes(column):
    batch = TextBuffer.of(pa.array(["before", *column], pa.string())[1:])
    words = batch.words()
    expected = [brute_force.words(text) for text in column]
    tokens = [
        word.decode() for word in batch.pick(words.starts, words.stops).to_pylist()
    ]
    assert tokens == sum(expected, [])
    assert np.diff(words.bounds).tolist() == list(map(len, expected))
    hashes = batch.hashes(words.starts, words.stops).tolist()
    assert len(set(hashes)) == len(set(tokens)) == len(set(zip(hashes, tokens)))
    joined = batch.single_spaced(words).to_arrow().to_pylist()
    assert joined == [" ".join(row_words).encode() for row_words in expected]


@deterministic_settings
@given(texts)
def test_normalize_texts_lowercases_and_collapses_separators(column):
    code_points, bounds = normalize_texts([text or "" for text in column], str.isalpha)
    for text, start, stop in zip(column, bounds, bounds[1:]):
        words = "".join(c.lower() if c.isalpha() else " " for c in text or "").split()
        assert "".join(map(chr, code_points[start:stop])) == " ".join(["", *words, ""])


@deterministic_settings
@given(st.lists(st.sampled_from([0, 1, 2, 5, 2**63, 2**63 + 1, 2**64 - 1])))
def test_argsort_hashes_is_exact_when_only_low_bits_differ(values):
    hashes = np.array(values, np.uint64)
    assert (
        arrays.argsort_hashes(hashes).tolist()
        == np.argsort(hashes, kind="stable").tolist()
    )


@deterministic_settings
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 20), st.integers(1, 5))))
def test_merges_overlapping_and_adjacent_spans(spans):
    rows, starts, lengths = np.array(spans, np.int64).reshape(-1, 3).T
    covered = {
        (row, pos)
        for row, start, length in spans
        for pos in range(start, start + length)
    }
    merged = list(zip(*arrays.merge_spans(rows, starts, starts + lengths)))
    positions = [
        (row, pos) for row, start, stop in merged for pos in range(start, stop)
    ]
    assert positions == sorted(covered)
    assert not any((row, stop) in covered for row, _, stop in merged)


@pytest.mark.parametrize("wide", [False, True])
def test_sharded_hash_table_round_trip(tmp_path, wide):
    rng = np.random.default_rng(1)
    hashes = np.sort(arrays.mix64(np.arange(5_000)))
    counts = rng.choice([0, 1, 254, 255, 256, 2**32 - 1, 2**40], (2, len(hashes)))
    table = ShardedHashTable(tmp_path.as_uri(), n_shards=3, n_counts=2, wide=wide)
    for shard in (0, 2):
        shard_mask = shards.assign_shards(hashes, 3) == shard
        table.write(shard, hashes[shard_mask], counts[:, shard_mask])
    with pytest.raises(FileNotFoundError):
        table.lookup(hashes)

    table = table.holding([0, 2])
    query_indices = rng.integers(len(hashes), size=9_000)
    expected = counts * (shards.assign_shards(hashes, 3) != 1)
    assert (table.lookup(hashes[query_indices]) == expected[:, query_indices]).all()
    assert not table.lookup(arrays.mix64(np.arange(5_000, 9_000))).any()


def test_remote_shards_are_fetched_once_per_executor(tmp_path, monkeypatch):
    store = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    executor_dir = tmp_path / "own"
    executor_dir.mkdir()
    monkeypatch.setattr(
        hash_arrays, "_locate", lambda uri: (store, uri.removeprefix("store://"))
    )
    monkeypatch.setattr(SparkFiles, "getRootDirectory", lambda: str(executor_dir))
    hashes = np.sort(arrays.mix64(np.arange(500)))
    counts = np.arange(500)[None]
    table = ShardedHashTable("store://models/words", n_shards=1, n_counts=1)
    table.write(0, hashes, counts)
    assert (table.holding([0]).lookup(hashes) == counts).all()

    # Corrupt the remote shard so that a second worker fails if it fetches it again.
    (tmp_path / "models/words/0.arrow").write_text("not Arrow")
    assert (table.holding([0]).lookup(hashes) == counts).all()
    assert len(list(executor_dir.iterdir())) == 1


@pytest.mark.parametrize("fan_out", [2, 1_024])
def test_map_shards_routes_each_record_once_regardless_of_fan_out(
    spark, monkeypatch, fan_out
):
    def add_shard_column(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield pa.table({"shard": (ids % 7).astype(np.int32), "id": ids})

    def collect_shard_ids(shard, records):
        return pa.table({"shard": [shard], "ids": [sorted(records["id"].to_pylist())]})

    monkeypatch.setattr(shards, "MAX_FAN_OUT", fan_out)
    actual = shards.map_shards(
        spark.range(0, 100, 1, 3),
        add_shard_column,
        7,
        collect_shard_ids,
        "shard long, ids array<long>",
    )
    assert sorted(actual.collect()) == [
        (shard, list(range(shard, 100, 7))) for shard in range(7)
    ]


def test_sample_is_capped_per_label_and_independent_of_partitioning(spark):
    examples = spark.range(1_003).selectExpr(
        "if(id < 3, 'rare', 'usual') label", "string(id) text"
    )
    counts = {"rare": 3, "usual": 1_000}
    sample = to_multiset(sample_per_label(examples, counts, 20))
    assert Counter(label for label, _, _ in sample) == {"rare": 3, "usual": 20}
    assert sample == to_multiset(sample_per_label(examples.repartition(5), counts, 20))


def test_stores_result_deletes_intermediate_files(spark):
    intermediate_files = []

    @stores_result
    def double_ids():
        intermediate = stored(spark.range(3))
        intermediate_files.extend(intermediate.inputFiles())
        return intermediate.selectExpr("2 * id")

    assert to_multiset(double_ids()) == Counter([(0,), (2,), (4,)])
    assert intermediate_files and not any(
        filesystem.exists(spark, path) for path in intermediate_files
    )
