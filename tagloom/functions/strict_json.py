"""Strict JSON parsing that rejects malformed documents instead of returning partial results.

By default, `from_json` keeps the parsable part of a malformed document, ignores trailing content after the first value
and coerces any value to a string where a string is expected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}


def with_parsed_json(
    df: DataFrame, output_col: str, json_col: str, schema: str
) -> DataFrame:
    """Parse `json_col` into the struct `output_col`; null unless the input is exactly one object matching `schema`.

    Missing and unknown fields are allowed. Declare a field as `variant` to check its type with `is_text`.
    """
    # Wrap the document between two sentinels, so trailing content causes a syntax error, adds an element or displaces
    # a sentinel. The sentinels contain the input's own hash, so the input cannot forge them.
    sentinel = F.concat(F.lit('{"_seal":"'), F.md5(json_col), F.lit('"}'))
    envelope = F.concat(
        F.lit('{"documents":['),
        sentinel,
        F.lit(","),
        json_col,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    element_schema = schema.replace("struct<", "struct<_seal: string, ", 1)
    parsed = F.from_json(
        envelope,
        f"documents array<{element_schema}>, damaged string",
        _STRICT_JSON_OPTIONS,
    )
    sentinel_checks = [
        F.get("_parsed.documents", index)["_seal"] == F.md5(json_col)
        for index in (0, 2)
    ]
    is_valid = (
        F.expr("_parsed.damaged IS NULL AND size(_parsed.documents) = 3")
        & sentinel_checks[0]
        & sentinel_checks[1]
    )
    # The explode blocks predicate pushdown, which would otherwise re-parse the JSON for every field a filter references.
    parsed_df = df.withColumn("_parsed", F.explode(F.array(parsed)))
    return parsed_df.withColumn(
        output_col, F.explode(F.array(F.when(is_valid, F.get("_parsed.documents", 1))))
    ).drop("_parsed")


def is_text(value: Column) -> Column:
    """Check whether a variant is a JSON string, JSON null or missing."""
    return value.isNull() | F.schema_of_variant(value).isin("STRING", "VOID")


def all_strings(values: Column) -> Column:
    """Check whether an array of variants is null or contains only strings and nulls."""
    return values.isNull() | F.forall(values, is_text)


def join_strings(values: Column, separator: str) -> Column:
    """Concatenate the non-null strings in an array of variants with `separator`; return '' for a null array."""
    return F.concat_ws(separator, values.cast("array<string>"))
