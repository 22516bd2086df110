"""Document DataFrame fixtures for the corpus operator tests."""

import pytest
from pyspark.sql.functions import length, lit
from pyspark.sql.types import StructType

from matchlake.sources.literals import create_small_df

_DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally, included to catch name collisions.
_CONFLICTING_COLUMNS = "row_key doc spans kept n_words score label start lines guess found_id cut a.b".split()


@pytest.fixture(scope="session")
def docs_of(spark):
    """Return a DataFrame factory for (doc_id, text, ...) rows that adds conflicting columns."""
    schema = StructType.fromDDL(_DOCUMENT_SCHEMA)
    extra_columns = {"n_chars": length("text").cast("long")} | dict.fromkeys(
        _CONFLICTING_COLUMNS, lit("mine")
    )

    def build_docs(rows):
        df = create_small_df(
            spark, (dict(zip(schema.names, row)) for row in rows), schema
        )
        return df.coalesce(2).withColumns(extra_columns)

    return build_docs
