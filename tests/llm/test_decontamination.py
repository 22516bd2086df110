"""Test leak detection recall on synthetic benchmark items injected into documents."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from matchlake.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from matchlake.llm.edit_distance import (
    CgkHash,
    bounded_edit_distance,
    substring_edit_distance,
)
from tests.llm import brute_force
from tests.llm.building import to_multiset, build_edge_case_rows, generate_text


@pytest.fixture
def benchmark_of(spark):
    return lambda items: spark.createDataFrame(
        items, "item_id long, text string"
    ).coalesce(1)


def add_typos(rng: Random, text: str, rate: float) -> str:
    chars = list(text)
    for _ in range(int(rate * len(text))):
        pos = rng.randrange(len(chars))
        chars[pos : pos + 1] = rng.choice([[], ["q"], ["q", chars[pos]]])
    return " ".join("".join(chars).split())


def test_bit_parallel_edit_distance_matches_brute_force():
    rng = Random(7)
    for _ in range(400):
        pattern, text = (
            "".join(rng.choices("abc", k=rng.randrange(90))) for _ in range(2)
        )
        distance = brute_force.distance_within(pattern, text)
        assert substring_edit_distance(pattern, text) == distance
        assert bounded_edit_distance(pattern, text, distance) == distance
        assert (
            not distance or bounded_edit_distance(pattern, text, distance - 1) is None
        )


def test_cgk_hash_tolerates_single_insertion():
    rng = np.random.default_rng(8)
    strings = rng.integers(97, 123, (33, 2_000), dtype=np.uint8)
    shifted = np.delete(strings, 3, axis=0)
    unrelated = np.roll(strings[:32], 1, axis=1)
    hashers = [CgkHash.draw(32, 18, rng) for _ in range(20)]
    assert (
        np.mean([hasher.of(strings[:32]) == hasher.of(shifted) for hasher in hashers])
        > 0.1
    )
    assert not np.any(
        [hasher.of(strings[:32]) == hasher.of(unrelated) for hasher in hashers]
    )


def test_finds_edited_items_with_exact_edit_distance(docs_of, benchmark_of):
    rng = Random(9)
    items = [generate_text(rng, rng.randrange(5, 60)) for _ in range(50)]
    rows, expected = [], set()
    for doc_id in range(300):
        item_id = doc_id % 50
        rate = (0, 0.05, 0.15, 0.15, 0.15, 0.4)[doc_id // 50]
        edited_item = add_typos(rng, items[item_id], rate)
        rows.append(
            (
                doc_id,
                f"{generate_text(rng, rng.randrange(1, 9))} {edited_item} {generate_text(rng, 3)}",
            )
        )
        distance = brute_force.distance_within(items[item_id], rows[-1][1])
        if distance <= 0.15 * len(items[item_id]):
            expected.add((doc_id, item_id, distance))

    leaks = find_leaks(
        docs_of(rows),
        benchmark_of(list(enumerate(items))),
        LeakSearchConfig(block_chars=4_000),
    )
    actual = set(to_multiset(leaks, "doc_id", "item_id", "distance"))
    near_threshold = {leak for leak in expected if leak[0] >= 100}
    assert actual <= expected and {leak for leak in expected if leak[2] == 0} <= actual
    assert len(actual & near_threshold) >= 0.9 * len(near_threshold)
    assert len(actual) >= 0.95 * len(expected)


def test_ignores_case_and_punctuation_without_flagging_edge_cases(
    docs_of, benchmark_of
):
    question = (
        "Which river flows through the town that the miller's daughter left in spring?"
    )
    reformatted = "!! ".join(question.upper().split())
    items = [(1, question), (1, question), (None, question), (2, None), (3, "one")]
    benchmark = benchmark_of(items)
    contaminated_rows = [
        (50, reformatted),
        (50, reformatted),
        (None, question),
        (7, f"{'pad ' * 50_000}{question}"),
    ]
    docs = docs_of(build_edge_case_rows() + contaminated_rows)

    flags = flag_contaminated(docs, benchmark).selectExpr(
        "*", "string(item_ids) AS listed"
    )
    expected = [(doc_id, False, 0, "[]", None) for doc_id, _ in build_edge_case_rows()]
    expected += [(doc_id, True, 2, "[1]", 0) for doc_id, _ in contaminated_rows]
    columns = "doc_id", "contaminated", "n_items", "listed", "min_distance"
    assert to_multiset(flags, *columns) == Counter(expected)
    assert to_multiset(drop_contaminated(docs, benchmark)) == to_multiset(
        docs_of(build_edge_case_rows())
    )
    assert to_multiset(drop_contaminated(docs, benchmark_of([]))) == to_multiset(docs)


def test_warns_when_recall_target_is_not_met(docs_of, benchmark_of):
    with pytest.warns(UserWarning, match="leaks at the edit limit"):
        find_leaks(
            docs_of([]),
            benchmark_of([(1, generate_text(Random(0), 30))]),
            LeakSearchConfig(max_repetitions=1),
        )
