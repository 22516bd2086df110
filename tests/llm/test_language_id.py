"""Test language identification accuracy on held-out documents in synthetic languages."""

from collections import Counter
from random import Random

import pytest

from matchlake.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tests.llm.building import to_multiset, build_edge_case_rows, generate_text

NORTHERN = "sk ut en vin gat ber".split()
SOUTHERN = "la mi co ra ne to".split()
SYLLABLES_BY_LANGUAGE = {
    "da": [*NORTHERN, "æg", "øj"],
    "no": [*NORTHERN, "kj", "øy"],
    "sv-FI": [*NORTHERN, "äl", "öm"],
    "es": [*SOUTHERN, "ña", "ón"],
    "pt": [*SOUTHERN, "ão", "çe"],
    "unlisted": "字 文 言 語".split(),
}


def generate_labelled_rows(seed: int, rows_per_language: int) -> list[tuple]:
    rng = Random(seed)
    codes = list(SYLLABLES_BY_LANGUAGE) * rows_per_language
    return [
        (doc_id, generate_text(rng, 30, SYLLABLES_BY_LANGUAGE[code]), code)
        for doc_id, code in enumerate(codes)
    ]


@pytest.fixture(scope="module")
def model(docs_of):
    invalid_rows = [(1, None, "xx"), (2, "12 34", "xx"), (3, "no label", None)]
    return fit_language_model(
        docs_of(generate_labelled_rows(1, 80) + invalid_rows), max_examples=60
    )


def test_fits_one_classifier_per_family_and_per_pair_within_family(model):
    assert model.families == [("da", "no", "sv-FI"), ("es", "pt"), ("unlisted",)]
    assert len(model.machines) == 3 + 3 + 1


def test_distinguishes_related_languages_using_only_text(docs_of, model):
    held_out = generate_labelled_rows(2, 50)
    mislabelled = [(doc_id, text.upper(), "es") for doc_id, text, _ in held_out]
    predictions = sorted(identify_languages(docs_of(mislabelled), model).collect())
    assert (
        sum(row.lang_pred == code for row, (_, _, code) in zip(predictions, held_out))
        >= 297
    )
    single_prediction = identify_languages(docs_of(held_out[7:8]), model).first()
    assert single_prediction == predictions[7]


def test_uses_full_text_and_is_undetermined_only_without_letters(docs_of, model):
    rng = Random(3)
    mixed_text = f"{generate_text(rng, 500, SYLLABLES_BY_LANGUAGE['es'])} {generate_text(rng, 50_000, SYLLABLES_BY_LANGUAGE['no'])}"
    rows = [*build_edge_case_rows(), (99, mixed_text)]
    predictions = identify_languages(docs_of(rows), model).collect()
    expected = [
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in rows
    ]
    assert Counter(
        (row.doc_id, row.lang_pred == "und") for row in predictions
    ) == Counter(expected)
    assert all(0 <= row.score <= 1 for row in predictions)
    assert [row.lang_pred for row in predictions if row.doc_id == 99] == ["no"]


def test_filters_out_unknown_languages(docs_of, model):
    docs = docs_of(
        [
            *generate_labelled_rows(4, 1),
            (10, "совсем другой язык"),
            (11, "404"),
            (12, None),
        ]
    )
    filtered = filter_by_language(docs, model)
    assert to_multiset(filtered) == to_multiset(docs.filter("doc_id < 10"))


def test_handles_single_language_and_empty_training_sets(docs_of):
    docs = docs_of([(1, "words", "en"), (2, "?", "en")])
    predictions = identify_languages(docs, fit_language_model(docs))
    assert to_multiset(predictions) == Counter([(1, "en", 1), (2, "und", 0)])
    empty_model = fit_language_model(docs_of([]))
    assert to_multiset(identify_languages(docs, empty_model), "lang_pred") == {
        ("und",): 2
    }
    assert to_multiset(filter_by_language(docs, empty_model), "doc_id") == {(1,): 1}
