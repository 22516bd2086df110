"""Tests for suffix tree and suffix array deduplication against brute-force sliding-window counts."""

from collections import Counter
from random import Random
from string import ascii_lowercase

import numpy as np
import pytest

from matchlake.llm import suffix_arrays, suffix_trees
from matchlake.llm.suffix_levels import SuffixArrayLevels
from tests.llm import brute_force
from tests.llm.building import (
    to_multiset,
    apply_random_edits,
    build_edge_case_rows,
    generate_text,
)


def build_repetitive_rows() -> list[tuple[int, str]]:
    """Build near-duplicates, shared passages and repeats near the 13-word and 400-byte thresholds."""
    rng = Random(10)
    base_text = generate_text(rng, 300)
    passage = generate_text(rng, 110)
    texts = [apply_random_edits(rng, base_text, rng.randrange(5)) for _ in range(25)]
    texts += [
        f"{generate_text(rng, 20)}\n{passage}\n{generate_text(rng, 20)}"
        for _ in range(40)
    ]
    texts += [" ".join(rng.choices("ab", k=300)) for _ in range(5)]
    for n_words, n_bytes in ((12, 399), (13, 400), (14, 401)):
        words, letters = generate_text(rng, n_words), "".join(
            rng.choices("ab\0", k=n_bytes)
        )
        texts += [
            f"{delimiter} {words} {delimiter}{letters}{delimiter}"
            for delimiter in "éè!"
        ]
    rng.shuffle(texts)
    return list(enumerate(texts, start=100))


def remove_byte_spans(rows: list[tuple], *span_dfs) -> list[bytes]:
    removed_positions = {
        (row.doc_id, offset)
        for spans_df in span_dfs
        for row in spans_df.collect()
        for span in row.spans
        for offset in range(*divmod(span, 2**32))
    }
    return [
        bytes(
            byte
            for offset, byte in enumerate(text.encode())
            if (doc_id, offset) not in removed_positions
        )
        for doc_id, text in rows
    ]


def test_removes_ngrams_seen_in_earlier_documents(docs_of):
    rows = build_edge_case_rows() + build_repetitive_rows()
    expected = [
        (
            doc_id,
            len(brute_force.words(text)),
            len(brute_force.words(text)) - len(kept_words),
            *kept_words,
        )
        for (doc_id, text), kept_words in zip(
            rows, brute_force.remove_seen_ngrams(rows, 13)
        )
    ]
    actual = suffix_trees.remove_duplicate_passages(docs_of(rows)).collect()
    assert Counter(
        (*row[:3], *brute_force.words(row.text)) for row in actual
    ) == Counter(expected)


@pytest.mark.parametrize("min_words", [1, 5])
def test_small_subtree_groups_preserve_results(docs_of, min_words):
    rng = Random(11)
    rows = [
        (n, f"{generate_text(rng, 1)} all say just this line {generate_text(rng, 2)}")
        for n in range(40)
    ]
    spans_df = suffix_trees.seen_spans(docs_of(rows), min_words, group_bytes=2_000)
    actual = [
        brute_force.words(kept_bytes.decode())
        for kept_bytes in remove_byte_spans(rows, spans_df)
    ]
    assert actual == brute_force.remove_seen_ngrams(rows, min_words)


def test_only_oversized_prefixes_are_extended(spark):
    rows = [(n, f"the {'cat' if n % 2 else n} {n} sat".encode()) for n in range(3, 103)]
    passages_df = spark.createDataFrame(rows, "doc_id long, passage binary").coalesce(1)
    plan = suffix_trees.find_oversized_prefixes(
        passages_df, min_words=4, max_bytes=1_000
    )
    assert {length: ids.tolist() for length, (_, ids) in plan.items()} == {
        1: [3],
        2: [3],
        4: [],
    }


def test_full_depth_nodes_group_identical_suffixes():
    suffix_indices, nodes = suffix_trees.find_full_depth_nodes(
        np.array([[0, 1, 2], [0, 1, 3], [1, 1, 2], [0, 1, 2]])
    )
    assert suffix_indices.tolist() == [0, 3] and nodes[0] == nodes[1]


@pytest.mark.parametrize("min_bytes", [400, 30])
def test_removes_duplicate_substrings(docs_of, min_bytes):
    rows = build_edge_case_rows() + build_repetitive_rows()
    deduped = brute_force.remove_duplicate_substrings(
        [text for _, text in rows], min_bytes
    )
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len((text or "").encode()) - len(kept_bytes),
            n_spans,
            kept_bytes,
        )
        for (doc_id, text), (kept_bytes, n_spans) in zip(rows, deduped)
    ]
    assert to_multiset(
        suffix_arrays.remove_repeats(docs_of(rows), min_bytes)
    ) == Counter(expected)


def test_skewed_anchors_are_split_without_losing_matches(docs_of, monkeypatch):
    monkeypatch.setattr(suffix_arrays, "shard_count", lambda *_: 3)
    rows = build_repetitive_rows()
    spans_df = suffix_arrays.repeated_spans(docs_of(rows), n_batches=3, shard_entries=4)
    expected = brute_force.remove_duplicate_substrings([text for _, text in rows], 400)
    assert remove_byte_spans(rows, spans_df) == [
        kept_bytes for kept_bytes, _ in expected
    ]


def test_incremental_indexing_matches_brute_force(docs_of):
    rows = build_repetitive_rows()
    index = suffix_arrays.SuffixIndex()
    span_dfs = []
    for batch_idx, expected_levels in enumerate([{1}, {2}, {1, 2}, {4}]):
        index, spans_df = index.add(docs_of(rows[batch_idx::4]))
        span_dfs.append(spans_df)
        assert set(index.levels) == expected_levels
    expected = brute_force.remove_duplicate_substrings([text for _, text in rows], 400)
    assert remove_byte_spans(rows, *span_dfs) == [
        kept_bytes for kept_bytes, _ in expected
    ]


def test_levels_stay_sorted_and_merge_in_powers_of_two():
    fragments = [generate_text(Random(seed), 3).encode() for seed in range(110)]
    index = SuffixArrayLevels(fragments, np.zeros(110, int), min_bytes=9)
    for batch in np.split(np.arange(110), 11):
        index.add(batch)
    assert {size: len(level) for size, level in index.levels.items()} == {
        8: 80,
        2: 20,
        1: 10,
    }
    assert [fragments[entry] for entry in index.levels[8]] == sorted(fragments[:80])


def test_strip_repeats_keeps_valid_utf8_and_drops_emptied_documents(docs_of):
    passage = generate_text(Random(12), 120)
    rows = [(1, f"one é{passage}é"), (2, f"two ©{passage}è end"), (3, f"\t{passage}")]
    rows += [(4, None), (5, "")]
    stripped_df = suffix_arrays.strip_repeats(docs_of(rows))
    assert stripped_df.columns == docs_of(rows).columns
    expected = [(1, "one ", 4), (2, "two  end", 8), (4, None, None), (5, "", 0)]
    assert to_multiset(stripped_df, "doc_id", "text", "n_chars") == Counter(expected)


def test_min_words_removes_passages_below_byte_threshold(docs_of):
    rng = Random(16)
    at_threshold, below_threshold = (
        " ".join(rng.choices(ascii_lowercase, k=count)) for count in (51, 50)
    )
    long_word = "".join(rng.choices(ascii_lowercase, k=400))
    blank = " " * 300
    rows = [
        (1, f"1\t{at_threshold}\t1"),
        (2, f"2\n{at_threshold}\n2"),
        (3, at_threshold),
    ]
    rows += [(4, f"4{long_word}4"), (5, f"5{long_word}5")]
    unchanged_rows = [
        (6, f"6x {below_threshold} x6"),
        (7, f"7x {below_threshold} x7"),
        (8, blank),
        (9, None),
    ]
    stripped_df = suffix_arrays.strip_repeats(
        docs_of(rows + unchanged_rows), min_words=51
    )
    expected = [(1, "1\t\t1"), (2, "2\n\n2"), (4, "44"), (5, "55"), *unchanged_rows]
    assert to_multiset(stripped_df, "doc_id", "text") == Counter(expected)


def test_duplicate_passages_below_byte_threshold_are_reported_but_not_removed(docs_of):
    rng = Random(17)
    at_threshold, below_threshold = (
        " ".join(rng.choices(ascii_lowercase, k=count)) for count in (51, 50)
    )
    long_word = "".join(rng.choices(ascii_lowercase, k=400))
    texts = [
        f"1\t{at_threshold}\t1",
        at_threshold,
        f"3{long_word}",
        long_word,
        below_threshold,
        below_threshold,
        None,
    ]
    docs_df = docs_of(list(enumerate(texts)))
    actual_df = suffix_arrays.remove_repeats(docs_df, passage_words=51)
    expected = zip(range(7), [0, 0, 400, 400, 0, 0, 0], [101, 101, 400, 400, 0, 0, 0])
    assert to_multiset(actual_df, "doc_id", "n_removed", "n_passage_bytes") == Counter(
        expected
    )
    baseline_df = suffix_arrays.remove_repeats(docs_df)
    assert sorted(actual_df.drop("n_passage_bytes").collect()) == sorted(
        baseline_df.collect()
    )
