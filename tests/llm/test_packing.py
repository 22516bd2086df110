"""Test packing plans against optimality conditions, and packed sequences with an exact round trip."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from matchlake.llm.packing import assemble_sequences, tokenize_and_chunk, pack
from matchlake.llm.packing_plan import (
    CombinationMatrix,
    nonnegative_least_squares,
    plan_patterns,
)
from matchlake.llm.queries import PACKING_TOKENIZER, tokenizer_file
from tests.llm.building import build_edge_case_rows, generate_text


@pytest.mark.parametrize("seed", range(5))
def test_nonnegative_least_squares_satisfies_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    matrix = CombinationMatrix(rng.integers(20, size=(3, 30)), rng.random((3, 30)))
    target = rng.random(20) * 100
    dense = matrix.dense(np.arange(30), 20)
    solution = nonnegative_least_squares(matrix, target)
    gradient = dense.T @ (dense @ solution - target)
    assert solution.min() >= 0 and gradient.min() > -1e-4
    assert np.abs(gradient[solution > 0]).max() < 1e-4


def test_plan_finds_perfect_packing_where_greedy_fails():
    # First-fit decreasing would pair the length-4 chunks and need 700 sequences.
    assert plan_patterns({4: 600, 3: 1_200}, 10) == [({3: 2, 4: 1}, 600)]


@pytest.mark.parametrize("n_pieces", [0, 1, 50, 10**9])
def test_plan_packs_each_chunk_once_and_is_near_optimal(n_pieces):
    weights = np.exp(-((np.log(np.arange(1, 65)) - 2.4) ** 2))
    counts = np.random.default_rng(0).multinomial(n_pieces, weights / weights.sum())
    histogram = Counter(dict(enumerate(counts.tolist(), start=1)))
    patterns = plan_patterns(histogram, 64)
    packed = Counter()
    for sizes, repeats in patterns:
        assert sum(size * count for size, count in sizes.items()) <= 64
        packed.update({size: count * repeats for size, count in sizes.items()})
    assert packed == histogram
    min_sequences = sum(size * count for size, count in histogram.items()) / 64
    assert sum(repeats for _, repeats in patterns) <= 1.001 * min_sequences + 2


@pytest.mark.parametrize(
    ("name", "length"), [(PACKING_TOKENIZER, 4_096), ("byte_bpe_50k.json", 100)]
)
def test_packed_sequences_round_trip_token_ids(docs_of, name, length):
    rng = Random(4)
    rows = build_edge_case_rows() + [
        (n, generate_text(rng, rng.randrange(300))) for n in range(100, 400)
    ]
    packed = pack(
        tokenize_and_chunk(docs_of(rows), tokenizer_file(name), length), length
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed, length, pad_id=7).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))

    actual, token_counts = Counter(), Counter()
    for chunk in packed.orderBy("offset").collect():
        assert chunk.offset == token_counts[chunk.sequence_id]
        assert chunk.offset in sequences[chunk.sequence_id].offsets
        token_counts[chunk.sequence_id] += chunk.length
        ids = np.frombuffer(sequences[chunk.sequence_id].ids, "<u4")[chunk.offset :][
            : chunk.length
        ]
        actual[chunk.doc_id, chunk.start, chunk.doc_tokens, *ids.tolist()] += 1

    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoded = [
        (i, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for i, text in rows
    ]
    assert actual == Counter(
        (doc_id, start, len(ids), *ids[start : start + length])
        for doc_id, ids in encoded
        for start in range(0, len(ids), length)
    )
    for sequence_id, n_tokens in token_counts.items():
        padding = np.frombuffer(sequences[sequence_id].ids, "<u4")[n_tokens:].tolist()
        assert n_tokens <= length
        assert padding == (
            [] if n_tokens.bit_count() == 1 else [7] * (length - n_tokens)
        )
    assert token_counts.total() > 0.97 * length * len(sequences)


def test_pack_rejects_oversized_chunks(spark):
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        pack(
            spark.range(1).selectExpr("id AS row_key", "id AS start", "9 AS length"), 8
        )
