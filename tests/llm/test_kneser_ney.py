"""Test the sharded language model against a dictionary-based reference implementation."""

import pickle
from random import Random

import pytest

from matchlake.llm.kneser_ney import estimate_discounts, score_documents, train_model
from tests.llm import brute_force
from tests.llm.building import build_edge_case_rows, generate_text

HELD_OUT_ROWS = [
    (50, generate_text(Random(13), 400)),
    (51, "LA la Unheard of la"),
    (52, None),
]


def test_reference_model_probabilities_sum_to_one():
    model = brute_force.KneserNey(
        [generate_text(Random(n), 200, list("abc")) for n in range(5)], 3
    )
    words = [word for (word,) in model.counts[1]] + ["unknown"]
    for context in [
        ("a", "b"),
        (brute_force.START,) * 2,
        ("unknown", "a"),
        ("a", "unknown"),
    ]:
        assert sum(
            model.probability((*context, word)) for word in words
        ) == pytest.approx(1)


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts(100, 50, 25, 10) == pytest.approx((0.5, 1.25, 2.2))
    assert (
        estimate_discounts(9, 0, 0, 0)
        == estimate_discounts(9, 1, 50, 1)
        == (0.5, 1, 1.5)
    )


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_reference_model(docs_of, tmp_path, order):
    training_rows = build_edge_case_rows()
    reference = brute_force.KneserNey([text for _, text in training_rows], order)
    model = train_model(
        docs_of(training_rows), order, str(tmp_path / "a model"), shard_grams=4_000
    )
    assert (model.n_types, model.n_tokens) == (
        len(reference.counts[1]),
        reference.counts[order].total(),
    )

    rows = training_rows + HELD_OUT_ROWS
    actual = score_documents(docs_of(rows), pickle.loads(pickle.dumps(model))).collect()
    for (doc_id, text), row in zip(rows, actual, strict=True):
        ngrams = reference.grams(text)
        n_known = sum(ngram[-1:] in reference.counts[1] for ngram in ngrams)
        assert (row.doc_id, row.n_tokens, row.n_known) == (doc_id, len(ngrams), n_known)
        assert row.score == pytest.approx(reference.score(text), rel=1e-9)
        assert row.perplexity == pytest.approx(10 ** (-row.score / len(ngrams)))
    with pytest.raises(FileExistsError):
        train_model(docs_of(training_rows), order, str(tmp_path / "a model"))


def test_empty_model_assigns_probability_one_to_unknown_words(docs_of):
    scores = score_documents(
        docs_of(HELD_OUT_ROWS), train_model(docs_of([]), order=2)
    ).collect()
    assert [(row.n_known, row.base_score, row.score) for row in scores] == [
        (0, 0, 0)
    ] * 3
