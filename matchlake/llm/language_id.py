"""Two-stage language identification: predict the family, then the language within it.

A one-vs-rest linear support vector machine (SVM) per family selects the family. Within it, a
one-vs-one SVM per language pair learns only the features that separate those two languages, and
the language with the most votes is predicted. See Goutte, Léger and Carpuat, "The NRC system for
discriminating similar languages" (VarDial 2014).
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations
from math import ceil
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, col
from pyspark.sql.types import StructType

from matchlake.llm.arrays import (
    lengths_to_bounds,
    column_to_numpy,
    concat_ranges,
    row_sums,
    run_bounds,
)
from matchlake.llm.sampling import sample_per_label
from matchlake.llm.steps import select_corpus_columns, apply_session_defaults, whole
from matchlake.llm.texts import (
    normalize_texts,
    apply_in_batches,
    split_batches,
    decode_strings,
)
from matchlake.sources.literals import create_small_df

UNDETERMINED = "und"
MAX_LANGUAGES = 500

# ISO 639-1 codes by family. An unlisted language is treated as its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
}

_FEATURE_BITS = 16
_MAX_NGRAM_LENGTH = 3
_EXCERPT_WORDS = (3, 12)
# Sigmoid scale for converting an SVM margin to a confidence: a margin of 1 maps to 0.98.
_SHARPNESS = 4.0

Languages = tuple[str, ...]


class _SparseVectors(NamedTuple):
    """Feature vectors in compressed sparse row (CSR) format."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return row_sums(weights.take(self.features) * self.values, self.bounds)

    def take(self, rows: np.ndarray) -> Self:
        lengths = np.diff(self.bounds)[rows]
        indices = concat_ranges(self.bounds[rows], lengths)
        return type(self)(
            self.features[indices], self.values[indices], lengths_to_bounds(lengths)
        )


@dataclass(frozen=True)
class LanguageModel:
    """Languages grouped by family, and SVM weights keyed by (positive, negative) languages."""

    families: Sequence[Languages]
    machines: Mapping[tuple[Languages, Languages], np.ndarray]

    def guess(self, spark: SparkSession, text: Column | str) -> Column:
        """Return a struct of ``lang_pred`` and ``score`` (0 to 1), based only on the full text.

        Null texts and texts without letters get ``und`` with score 0, as does every text if the
        model had no training data.
        """
        families = self.families
        broadcast_weights = spark.sparkContext.broadcast(self.machines)

        @arrow_udf("lang_pred string, score double")
        def guess_language(column: pa.Array) -> pa.Array:
            return apply_in_batches(
                partial(_predict_languages, families, broadcast_weights.value), column
            )

        # Mark as nondeterministic so that filtering on the prediction does not run the UDF twice.
        return guess_language.asNondeterministic()(text)


def fit_language_model(
    docs: DataFrame,
    max_examples: int = 1_500,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    label_col: str = "lang",
) -> LanguageModel:
    """Train on the labelled documents that contain at least one letter.

    Each SVM is fitted in its own task, on about ``max_examples`` sampled documents per class. The
    sample is augmented with short excerpts so that the model can also classify short phrases.
    """
    examples = apply_session_defaults(docs).select(
        col(label_col).cast("string").alias("label"), "text"
    )
    examples = examples.filter(col("label").isNotNull() & col("text").rlike(r"\p{L}"))
    label_counts = dict(examples.groupBy("label").count().take(MAX_LANGUAGES + 1))
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"The column {label_col} holds more than {MAX_LANGUAGES} languages"
        )

    groups = _group_by_family(sorted(label_counts), families)
    class_pairs = [
        ((lang_a,), (lang_b,))
        for group in groups
        for lang_a, lang_b in combinations(group, 2)
    ]
    if len(groups) > 1:
        class_pairs += [
            (group, _get_languages_outside_family(groups, group)) for group in groups
        ]
    if not class_pairs:
        return LanguageModel(groups, {})

    class_assignments = create_small_df(
        docs.sparkSession,
        (
            {
                "duel": pair_id,
                "label": code,
                "sign": sign,
                "quota": ceil(max_examples / len(languages)),
            }
            for pair_id, pair in enumerate(class_pairs)
            for sign, languages in zip((1, -1), pair)
            for code in languages
        ),
        StructType.fromDDL("duel int, label string, sign int, quota int"),
    )
    fitted = (
        sample_per_label(examples, label_counts, max_examples)
        .join(broadcast(class_assignments), "label")
        .filter("draw <= quota")
        .repartitionById(len(class_pairs), "duel")
        .groupBy("duel")
        .applyInArrow(_fit_svm, "duel int, weights array<float>")
        .toArrow()
    )
    weights = dict(
        zip(
            column_to_numpy(fitted, "duel").tolist(), column_to_numpy(fitted, "weights")
        )
    )
    zero_weights = np.zeros(2**_FEATURE_BITS, np.float32)
    return LanguageModel(
        groups,
        {pair: weights.get(i, zero_weights) for i, pair in enumerate(class_pairs)},
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for every document, without a shuffle."""
    prediction = model.guess(docs.sparkSession, "text")
    return (
        select_corpus_columns(docs)
        .select("doc_id", prediction.alias("guess"))
        .select("doc_id", "guess.*")
    )


def filter_by_language(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep documents classified as one of the model's languages with at least ``min_score``.

    A model with no languages cannot classify anything, so it keeps every text containing a letter.
    """
    if not model.families:
        return docs.filter(col("text").rlike(r"\p{L}"))
    predictions = whole(docs).select(
        "doc", model.guess(docs.sparkSession, "doc.text").alias("guess")
    )
    is_accepted = (col("guess.score") >= min_score) & (
        col("guess.lang_pred") != UNDETERMINED
    )
    return predictions.filter(is_accepted).select("doc.*")


def _group_by_family(
    languages: Sequence[str], families: Mapping[str, Sequence[str]]
) -> list[Languages]:
    family_by_code = {
        code: (name,) for name, codes in families.items() for code in codes
    }
    groups: dict[tuple[str] | str, list[str]] = {}
    for language in languages:
        code = language.lower().replace("_", "-").split("-")[0]
        groups.setdefault(family_by_code.get(code, code), []).append(language)
    return [tuple(group) for group in groups.values()]


def _get_languages_outside_family(
    families: Sequence[Languages], family: Languages
) -> Languages:
    return tuple(
        language for other in families if other != family for language in other
    )


def _vectorize_texts(texts: list[str]) -> tuple[_SparseVectors, np.ndarray]:
    """Return hashed character n-gram vectors and a mask of the texts that contain a letter.

    Each vector holds the square roots of the n-gram counts, L2-normalized.
    """
    code_points, bounds = normalize_texts(texts, str.isalpha)
    lengths = np.diff(bounds)
    key_type = np.promote_types(
        np.uint32, np.min_scalar_type(len(bounds) << _FEATURE_BITS)
    )
    row_prefixes = np.arange(len(bounds), dtype=key_type) << _FEATURE_BITS
    keys = np.tile(np.repeat(row_prefixes[:-1], lengths), (_MAX_NGRAM_LENGTH, 1))
    ngram_hashes = np.zeros(len(code_points), np.uint32)
    for offset, ngram_keys in enumerate(keys):
        ngram_hashes[: len(code_points) - offset] += code_points[offset:]
        ngram_hashes *= np.uint32(0x9E3779B1)
        ngram_keys |= ngram_hashes >> np.uint32(32 - _FEATURE_BITS)
        n_incomplete = np.minimum(lengths, offset)
        ngram_keys[concat_ranges(bounds[1:] - n_incomplete, n_incomplete)] = (
            row_prefixes[-1]
        )

    keys = np.sort(keys, axis=None)
    key_bounds = np.searchsorted(keys, row_prefixes)
    runs = run_bounds(keys[: key_bounds[-1]])
    vector_bounds = np.searchsorted(runs, key_bounds)
    totals = np.repeat(np.diff(key_bounds).astype(np.float32), np.diff(vector_bounds))
    features = (keys[runs[:-1]] & (2**_FEATURE_BITS - 1)).astype(np.intp)
    values = np.sqrt(np.diff(runs).astype(np.float32) / totals)
    return _SparseVectors(features, values, vector_bounds), lengths > 1


def _fit_svm(examples: pa.Table) -> pa.Table:
    examples = examples.sort_by([("draw", "ascending"), ("label", "ascending")])
    rng = np.random.default_rng(0)
    signed_vectors = []
    for batch in split_batches(examples.to_batches()):
        texts = [
            excerpt
            for text in decode_strings(batch["text"])
            for excerpt in _sample_excerpts(text, rng)
        ]
        signs = np.repeat(
            column_to_numpy(batch, "sign"), 1 + len(_EXCERPT_WORDS)
        ).tolist()
        (features, values, bounds), has_letter = _vectorize_texts(texts)
        for row in np.flatnonzero(has_letter):
            row_slice = slice(bounds[row], bounds[row + 1])
            signed_vectors.append((features[row_slice], signs[row] * values[row_slice]))
    weights = _run_dual_coordinate_descent(signed_vectors, rng)
    return pa.table({"duel": examples["duel"][:1], "weights": [weights]})


def _sample_excerpts(text: str, rng: np.random.Generator) -> Iterator[str]:
    yield text
    words = text.split()
    for length in _EXCERPT_WORDS:
        start = rng.integers(max(1, len(words) - length + 1))
        yield " ".join(words[start : start + length])


def _run_dual_coordinate_descent(
    signed_vectors: Sequence[tuple[np.ndarray, np.ndarray]],
    rng: np.random.Generator,
    cost: float = 1.0,
    max_epochs: int = 10,
) -> np.ndarray:
    """Minimize the hinge loss over unit vectors premultiplied by their class label (+1 or -1).

    Implements the dual coordinate descent of Hsieh et al. (ICML 2008).
    """
    weights = np.zeros(2**_FEATURE_BITS, np.float32)
    multipliers = [0.0] * len(signed_vectors)
    for _ in range(max_epochs):
        max_step = 0.0
        for row in rng.permutation(len(signed_vectors)).tolist():
            features, values = signed_vectors[row]
            neg_gradient = 1 - float(weights.take(features) @ values)
            if step := min(
                max(neg_gradient, -multipliers[row]), cost - multipliers[row]
            ):
                multipliers[row] += step
                weights[features] += step * values
                max_step = max(max_step, abs(step))
        if max_step < 0.05:
            break
    return weights


def _predict_languages(
    families: Sequence[Languages], machines: Mapping, column: pa.Array
) -> dict:
    vectors, has_letter = _vectorize_texts(decode_strings(column))
    languages = np.full(len(column), UNDETERMINED, object)
    scores = np.zeros(len(column))
    margins = np.zeros((1, len(column)))
    if len(families) > 1:
        margins = np.array(
            [
                vectors.dot(
                    machines[group, _get_languages_outside_family(families, group)]
                )
                for group in families
            ]
        )
    odds = np.exp(margins.astype(float) * _SHARPNESS / 2)
    for family_idx, family in enumerate(families):
        rows = np.flatnonzero(has_letter & (margins.argmax(axis=0) == family_idx))
        languages[rows], confidence = _predict_one_vs_one(
            family, machines, vectors.take(rows)
        )
        scores[rows] = confidence * odds[family_idx, rows] / odds[:, rows].sum(axis=0)
    return {"lang_pred": pa.array(languages, pa.string()), "score": scores}


def _predict_one_vs_one(
    family: Languages, machines: Mapping, vectors: _SparseVectors
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top-voted language and its minimum pairwise probability (the tiebreaker)."""
    n_rows = len(vectors.bounds) - 1
    votes = np.zeros((len(family), n_rows))
    min_probs = np.ones((len(family), n_rows))
    for i, j in combinations(range(len(family)), 2):
        margin = vectors.dot(machines[(family[i],), (family[j],)]).astype(float)
        prob = 1 / (1 + np.exp(-_SHARPNESS * margin))
        for lang_idx, lang_prob in ((i, prob), (j, 1 - prob)):
            votes[lang_idx] += lang_prob > 0.5
            min_probs[lang_idx] = np.minimum(min_probs[lang_idx], lang_prob)
    best_idx = (votes + min_probs / 2).argmax(axis=0)
    return np.array(family, object)[best_idx], min_probs[best_idx, np.arange(n_rows)]
