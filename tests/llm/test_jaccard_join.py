"""Test near-duplicate pairs and clusters against a brute-force all-pairs comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from matchlake.llm.arrays import lengths_to_bounds
from matchlake.llm.divide_skip import (
    InvertedIndex,
    find_similar_pairs,
    find_spanning_pairs,
)
from matchlake.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    link_counts,
    similar_pairs,
    similarity_classes,
)
from tests.llm import brute_force
from tests.llm.building import (
    to_multiset,
    apply_random_edits,
    build_edge_case_rows,
    generate_text,
)


def families() -> list[tuple[int, str]]:
    """Build rows with star- and chain-shaped near-duplicate clusters, exact duplicates, a shared
    footer and a pair exactly at the similarity threshold.
    """
    rng = Random(2)
    centre = generate_text(rng, 90)
    footer = generate_text(rng, 40)
    chain = [generate_text(rng, 70)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    unique_words = [f"w{i}" for i in range(24)]
    texts = [
        *[apply_random_edits(rng, centre, rng.randrange(4)) for _ in range(70)],
        *chain,
        *[f"{generate_text(rng, rng.randrange(1, 12))} {footer}" for _ in range(30)],
        *[" ".join(unique_words[:length]) for length in (24, 20, 16)],
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, start=100))


def find_connected_components(edges, n_nodes: int) -> set[frozenset]:
    components = {node: frozenset([node]) for node in range(n_nodes)}
    for left, right in edges:
        merged = components[left] | components[right]
        components |= dict.fromkeys(merged, merged)
    return set(components.values())


@pytest.mark.parametrize("percent", [1, 50, 80, 100])
def test_divide_skip_matches_brute_force(percent):
    rng = Random(percent)
    for _ in range(40):
        token_probs = [
            rng.choice([0.05, 0.5, 0.95, 1]) for _ in range(rng.randrange(1, 30))
        ]
        token_sets = [
            frozenset(
                token for token, prob in enumerate(token_probs) if rng.random() < prob
            )
            or {99}
            for _ in range(30)
        ]
        tokens = np.array(
            [token for token_set in token_sets for token in token_set], np.uint64
        )
        index = InvertedIndex(
            tokens, lengths_to_bounds(np.array(list(map(len, token_sets))))
        )
        expected = [
            (i, j)
            for i, j in combinations(range(30), 2)
            if brute_force.similar(token_sets[i], token_sets[j], percent)
        ]
        assert sorted(find_similar_pairs(index, percent)) == expected

        labels = [rng.randrange(60) for _ in token_sets]
        known_edges = [(labels.index(label), i) for i, label in enumerate(labels)]
        spanning_edges = list(find_spanning_pairs(index, percent, labels))
        assert find_connected_components(
            spanning_edges + known_edges, 30
        ) == find_connected_components(expected + known_edges, 30)
        assert len(spanning_edges) == len(set(labels)) - len(
            find_connected_components(expected + known_edges, 30)
        )


@pytest.mark.parametrize("tile_shingles", [500_000, 900])
def test_similarity_classes_match_connected_components(docs_of, tile_shingles):
    rows = build_edge_case_rows() + families()
    actual = similarity_classes(
        docs_of(rows), SimilarityConfig(tile_shingles=tile_shingles)
    )
    expected = Counter(brute_force.cluster_by_similarity(rows))
    assert to_multiset(actual, "doc_id", "n_shingles", "component_id") == expected


@pytest.mark.parametrize("percent", [40, 80])
def test_finds_all_similar_pairs_of_distinct_shingle_sets(docs_of, percent):
    id_by_shingles = {
        brute_force.shingles(text): doc_id for doc_id, text in reversed(families())
    }
    expected = [
        tuple(sorted([id_by_shingles[left], id_by_shingles[right]]))
        for left, right in combinations(id_by_shingles, 2)
        if brute_force.similar(left, right, percent)
    ]
    actual = similar_pairs(
        docs_of(families()), SimilarityConfig(min_percent=percent, tile_shingles=900)
    )
    assert to_multiset(actual) == Counter(expected)


def test_link_counts_include_exact_and_near_duplicates(docs_of):
    rows = build_edge_case_rows() + families()
    shingle_sets = [brute_force.shingles(text) for _, text in rows]
    expected = []
    for (doc_id, _), shingles in zip(rows, shingle_sets):
        duplicate_ids = {
            other_id
            for (other_id, _), other in zip(rows, shingle_sets)
            if shingles and other == shingles
        } - {None}
        n_similar = sum(brute_force.similar(shingles, other) for other in shingle_sets)
        expected.append(
            (doc_id, min(duplicate_ids, default=None), max(n_similar - 1, 0))
        )
    assert to_multiset(
        link_counts(docs_of(rows), SimilarityConfig(tile_shingles=900))
    ) == Counter(expected)


def test_finds_all_pairs_exactly_at_threshold(docs_of):
    rng, rows = Random(15), []
    for pair in range(1_500):
        n_unshared = rng.randint(1, 6)
        words = [f"{pair}-{pos}" for pos in range(5 * n_unshared)]
        offset = rng.randint(0, n_unshared)
        rows += enumerate(
            map(" ".join, [words[offset:], words[: 4 * n_unshared + offset]]),
            start=2 * pair,
        )
    actual = similarity_classes(docs_of(rows), SimilarityConfig(shingle_words=1))
    assert to_multiset(actual, "doc_id", "component_id") == Counter(
        (n, n - n % 2) for n in range(3_000)
    )


def test_deduplication_keeps_one_row_per_cluster(docs_of):
    text = generate_text(Random(3), 200)
    rows = [(5, text), (5, text), (None, text), (9, f"{text} more")]
    rows += [(6, ""), (7, None), (None, "a")]
    deduplicated = drop_near_duplicates(docs_of(rows))
    assert deduplicated.columns == docs_of(rows).columns
    assert to_multiset(deduplicated, "doc_id", "text") == Counter(
        [(5, text), (6, ""), (7, None), (None, "a")]
    )
