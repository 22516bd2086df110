"""Tests for the LLM queries and corpus pipeline on sample data and on empty or all-null tables."""

import hashlib
import zlib
from collections import Counter
from math import log10
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from matchlake.llm import queries
from tests.llm import brute_force
from tests.llm.building import (
    to_multiset,
    apply_random_edits,
    build_edge_case_rows,
    generate_text,
)


@pytest.fixture(scope="module")
def sample(sample_dir) -> list[tuple]:
    table = pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    return sorted(tuple(row.values()) for row in table.to_pylist())


def sha256_hex(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def assign_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


def test_unseen_words_digests_match_brute_force(spark, sample_dir, sample):
    deduped = brute_force.remove_seen_ngrams(sample, 13)
    expected = [
        (doc_id, sha256_hex(" ".join(words).encode()))
        for (doc_id, _), words in zip(sample, deduped)
    ]
    actual_df = queries.unseen_words(spark, sample_dir)
    assert to_multiset(actual_df, "doc_id", "kept_sha256") == Counter(expected)


def test_unrepeated_bytes_digests_match_brute_force(spark, sample_dir, sample):
    deduped = brute_force.remove_duplicate_substrings([text for _, text in sample], 400)
    expected = [
        (doc_id, sha256_hex(kept_bytes))
        for (doc_id, _), (kept_bytes, _) in zip(sample, deduped)
    ]
    actual_df = queries.unrepeated_bytes(spark, sample_dir)
    assert to_multiset(actual_df, "doc_id", "kept_sha256") == Counter(expected)


def test_language_identification_accuracy_on_held_out_documents(spark, sample_dir):
    labels = dict(queries.read(spark, sample_dir).select("doc_id", "lang").collect())
    held_out = (
        queries.document_languages(spark, sample_dir).filter("held_out").collect()
    )
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in labels if assign_fold(doc_id, 4) == 2
    }
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.95 * len(
        held_out
    )


def test_language_model_beats_unigram_baseline_on_held_out_documents(
    spark, sample_dir, sample
):
    tokens = {
        doc_id: [*brute_force.lowercase_words(text), None] for doc_id, text in sample
    }
    counts = Counter(
        token
        for doc_id in tokens
        if assign_fold(doc_id, 10)
        for token in tokens[doc_id]
    )
    total = counts.total()
    rows = queries.language_model_scores(spark, sample_dir).collect()
    for row in rows:
        unigram_probs = [
            (counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1))
            for token in tokens[row.doc_id]
        ]
        assert (row.held_out, row.train_tokens) == (
            assign_fold(row.doc_id, 10) == 0,
            total,
        )
        assert row.base_score == pytest.approx(sum(map(log10, unigram_probs)))
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = Random(14)
    base_text = generate_text(rng, 200)
    passage = generate_text(rng, 120)
    benchmark_text = generate_text(rng, 30)
    short_words = " ".join(rng.choices(["to", "be", "or", "not"], k=51))
    texts = {
        100: base_text,
        101: apply_random_edits(rng, base_text, 1),
        102: "404 !!",
        103: f"{generate_text(rng, 150)}\t{passage}",
        104: passage,
        105: f"{generate_text(rng, 50)} {benchmark_text}",
        106: generate_text(rng, 80),
        107: f"{generate_text(rng, 150)}\t{short_words}",
        108: short_words,
    }
    rows = [*texts.items(), *build_edge_case_rows()]
    documents = [
        {"doc_id": doc_id, "text": text, "lang": "xx"} for doc_id, text in rows
    ]
    pq.write_table(pa.Table.from_pylist(documents), tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )

    expected_docs = [
        (100, base_text),
        (103, texts[103].removesuffix(passage)),
        (106, texts[106]),
    ]
    expected_docs.append((107, texts[107].removesuffix(short_words)))
    expected_df = queries.sequence_layout(
        spark.createDataFrame(expected_docs, "doc_id long, text string")
    )
    actual_df = corpus_pipeline.run(spark, str(tmp_path)).filter(
        "doc_id BETWEEN 100 AND 108"
    )
    assert to_multiset(actual_df, *actual_df.columns[:5]) == to_multiset(
        expected_df, *actual_df.columns[:5]
    )


@pytest.mark.parametrize("n_rows", [0, 2])
def test_handles_empty_and_all_null_tables(spark, sample_dir, tmp_path, n_rows):
    for filename in ("documents.parquet", "pages.parquet", "benchmark.parquet"):
        null_table = pa.Table.from_pylist(
            [{}] * n_rows, pq.read_schema(f"{sample_dir}/{filename}")
        )
        pq.write_table(null_table, tmp_path / filename)
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
    all_queries = [
        queries.benchmark_leaks,
        queries.document_languages,
        queries.document_quality,
        queries.language_model_scores,
        queries.near_duplicate_classes,
        queries.packed_pieces,
        queries.page_texts,
        queries.token_counts,
        queries.unrepeated_bytes,
        queries.unseen_words,
    ]
    for query in all_queries:
        assert len(query(spark, str(tmp_path)).collect()) == n_rows, query.__name__
