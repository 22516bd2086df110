"""Parse JSON documents as variants so that a bad entry or field does not affect the others."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    from_json,
    isnotnull,
    isnull,
    json_array_length,
    lit,
    rlike,
    schema_of_variant,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    zip_with,
)

from matchlake.functions.json_scanner import extract_array_elements, tamed

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "refused",
}
_FALLBACK_PARSE_TYPE = pa.struct(
    {"payloads": pa.list_(pa.string()), "tamed": pa.list_(pa.string())}
)


def with_entries(documents: DataFrame, array_key: str | None = None) -> DataFrame:
    """Parse each ``body`` as a JSON array, or as an object with an array under ``array_key``.

    Adds ``well_formed`` (whether the body is exactly one JSON value), ``entries`` (the array
    elements as variants) and ``payloads`` (the elements as JSON text). The last two are null if
    there is no such array. Payloads require an extra parse unless the column is pruned. Malformed
    bodies never raise an error.

    Each element is a separate variant, so body size is not limited. Spark's parser also rejects
    well-formed JSON with very long numbers or very deep nesting, so bodies in which it finds no
    array are reparsed with an exact fallback parser and flagged as ``reread``.
    """

    def parse_body(element_type: str) -> Column:
        body_type = (
            f"struct<{array_key}: array<{element_type}>>"
            if array_key
            else f"array<{element_type}>"
        )
        wrapped = concat(lit('{"body":'), "body", lit("}"))
        return from_json(
            wrapped, f"body {body_type}, refused string", _STRICT_JSON_OPTIONS
        )

    # Spark's parser ignores trailing content after the first value. Detect it by parsing twice:
    # such text cannot be valid both as an object member and as the only element of an array.
    has_no_trailing_content = json_array_length(concat(lit("["), "body", lit("]"))) == 1
    path = f"body.{array_key}" if array_key else "body"
    is_parsed = (
        isnull("_first.refused") & isnotnull(f"_first.{path}") & has_no_trailing_content
    )

    @arrow_udf("payloads array<string>, tamed array<string>")
    def reparse_bodies(bodies: pa.Array) -> pa.Array:
        results = [
            _parse_with_fallback(body, array_key)
            for body in bodies.cast(pa.binary()).to_pylist()
        ]
        return pa.array(results, _FALLBACK_PARSE_TYPE)

    needs_fallback = col("reread")
    entries = when(
        needs_fallback, transform("_second.tamed", lambda text: try_parse_json(text))
    )
    well_formed = when(isnull("_refused"), ~needs_fallback).otherwise(
        isnotnull("_second")
    )
    payloads = zip_with(f"_first.{path}", f"_texts.{path}", _extract_payload)
    return (
        documents.withColumn("_first", parse_body("variant"))
        .withColumn("reread", ~coalesce(is_parsed, lit(False)))
        # Rows are copied several times around a Python UDF, so carry only the rejected bodies.
        .withColumn("_refused", when(needs_fallback, col("body")))
        .withColumn(
            "_second",
            reparse_bodies.asNondeterministic()(when(needs_fallback, col("_refused"))),
        )
        .withColumn("_texts", parse_body("string"))
        .select(
            *documents.columns,
            needs_fallback,
            well_formed.alias("well_formed"),
            entries.otherwise(col(f"_first.{path}")).alias("entries"),
            when(needs_fallback, col("_second.payloads"))
            .otherwise(payloads)
            .alias("payloads"),
        )
    )


def _parse_with_fallback(body: bytes | None, array_key: str | None) -> dict | None:
    if body is None:
        return None
    try:
        payloads = extract_array_elements(body.decode(errors="replace"), array_key)
    except ValueError:
        return None
    return {"payloads": payloads, "tamed": payloads and list(map(tamed, payloads))}


def _extract_payload(entry: Column, text: Column) -> Column:
    """Return an element's raw JSON text, since serializing the variant would turn 3.0 into 3.

    Raw extraction unquotes bare strings and gives SQL null for JSON null, so those are serialized.
    """
    has_no_id = isnull(try_variant_get(entry, "$.id", "variant"))
    is_string = has_no_id & (schema_of_variant(entry) == "STRING")
    return when(is_string, to_json(entry)).otherwise(coalesce(text, lit("null")))


def starts_with_json_object(text: Column | str) -> Column:
    """Return whether JSON text starts with an opening brace, ignoring leading whitespace."""
    return rlike(text, lit(r"\A\s*\{"))


def text_at(document: Column | str, path: str) -> Column:
    """Return the string at ``path``, or null if the value is missing or not a string."""
    value = try_variant_get(document, path, "variant")
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def printed_at(document: Column | str, path: str) -> Column:
    """Return the value at ``path`` cast to a string, so ``3`` and ``"3"`` are equivalent."""
    return try_variant_get(document, path, "string")
