"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the data directory. Every stage except the last preserves the input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from matchlake.llm.decontamination import drop_contaminated
from matchlake.llm.jaccard_join import drop_near_duplicates
from matchlake.llm.language_id import fit_language_model, filter_by_language
from matchlake.llm.queries import read, sequence_layout
from matchlake.llm.steps import stores_result
from matchlake.llm.suffix_arrays import strip_repeats


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or clearly match none of the labelled languages.

    Labels are only used to train the model. All documents, labelled or not, are classified by text.
    """
    return filter_by_language(docs, fit_language_model(docs))


def keep_one_of_each_kind(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest document id in each cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of 400 bytes or over 50 words, and drop documents left empty."""
    return strip_repeats(docs, min_words=51)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or near match of a benchmark item in ``sf_dir``."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences, returning one row per document chunk."""
    return sequence_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_kind),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


@stores_result
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read(spark, sf_dir)
    for _, stage in STAGES:
        docs = stores_result(stage)(spark, docs, sf_dir)
    return docs
