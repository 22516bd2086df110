"""Queries that run the corpus operators with standard parameters on a data directory's tables."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, regexp_replace, sha2, size, trim

from matchlake import filesystem
from matchlake.llm.decontamination import flag_contaminated
from matchlake.llm.html_extraction import extract_main_text, fit_block_classifier
from matchlake.llm.jaccard_join import similarity_classes
from matchlake.llm.kneser_ney import score_documents, train_model
from matchlake.llm.language_id import fit_language_model, identify_languages
from matchlake.llm.line_frequency import judge_quality
from matchlake.llm.packing import tokenize_and_chunk, pack
from matchlake.llm.suffix_arrays import remove_repeats
from matchlake.llm.suffix_trees import remove_duplicate_passages
from matchlake.llm.wordpiece import Vocabulary, count_tokens

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"


def read(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read ``<table_name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(filesystem.join(data_dir, f"{table_name}.parquet"))


def tokenizer_file(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename))


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` out of ``n_folds``. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word counts, boilerplate metrics and quality filter result."""
    return judge_quality(read(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "n_removed_words"),
        size("removed_lines").cast("long").alias("n_removed_lines"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.8."""
    return similarity_classes(read(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = read(spark, data_dir)
    held_out = in_fold(2, 4)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def sequence_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each chunk's position in the packed sequences, with a checksum of its token ids."""
    chunks = tokenize_and_chunk(docs, tokenizer_file(PACKING_TOKENIZER, tokenizer_dir))
    return pack(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the layout of all documents packed into 4,096-token training sequences."""
    return sequence_layout(read(spark, data_dir), tokenizer_dir)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read(spark, data_dir, "pages")
    return extract_main_text(pages, fit_block_classifier(pages))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens using greedy WordPiece tokenization."""
    vocabulary = Vocabulary.load(tokenizer_file(COUNTING_VOCABULARY, tokenizer_dir))
    return count_tokens(read(spark, data_dir), vocabulary)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated with benchmark items and report which items match."""
    return flag_contaminated(read(spark, data_dir), read(spark, data_dir, "benchmark"))


def unseen_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing word 13-grams that occur in an earlier document."""
    normalized_text = trim(regexp_replace("text", r"[ \x09-\x0D]{2,}|[\x09-\x0D]", " "))
    return remove_duplicate_passages(read(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def unrepeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing duplicate substrings of at least 400 bytes.

    ``n_passage_bytes`` also counts duplicate passages over 50 words that are too short to remove.
    """
    return remove_repeats(read(spark, data_dir), passage_words=51).select(
        *("doc_id", "n_bytes", "n_removed", "n_spans"),
        *(sha2("kept", 256).alias("kept_sha256"), "n_passage_bytes"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram language model, holding out 10% from training."""
    docs = read(spark, data_dir)
    held_out = in_fold(0, 10)
    model = train_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        *("doc_id", held_out.alias("held_out"), "n_tokens", "n_known"),
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        *("base_score", "score", "perplexity"),
    )
