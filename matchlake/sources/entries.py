"""Explode JSON arrays of matches into one row per entry."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, posexplode_outer

from matchlake.functions.documents import printed_at, text_at
from matchlake.functions.parsing import whole_number


def explode_entries(documents: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode ``entries`` into a variant ``entry`` column and its zero-based ``entry_no``.

    With ``keep_empty``, a document without entries produces one row with both columns null.
    """
    # A non-outer explode adds a size filter, which would evaluate the array two more times.
    exploded_df = documents.select(
        "*", posexplode_outer("entries").alias("entry_no", "entry")
    )
    exploded_df = exploded_df.drop("body", "entries", "payloads")
    return exploded_df if keep_empty else exploded_df.filter("entry_no IS NOT NULL")


def explode_payloads(documents: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Return one row per entry with ``entry_no``, ``match_id``, ``status`` and JSON ``payload``."""
    zipped_df = documents.withColumn("entries", arrays_zip("entries", "payloads"))
    entry_columns = {
        "match_id": whole_number(printed_at("entry.entries", "$.id")),
        "status": text_at("entry.entries", "$.status"),
        "payload": col("entry.payloads"),
    }
    return (
        explode_entries(zipped_df, keep_empty).withColumns(entry_columns).drop("entry")
    )
