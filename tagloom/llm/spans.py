"""Find regex matches with their offsets and redact text spans, using only built-in Spark functions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.functions.quoting import sql_name, sql_text
from tagloom.llm.corpus import deduplicate_by_id

_MATCH_SCHEMA = "struct<kind: string, place: int, value: string, gap: int, before: string, after: string>"
# Prepending this byte order mark stops the UTF-32 decoder from stripping one that is part of the text.
_UTF32_BE_BOM = bytes.fromhex("0000feff")


def find_matches(
    texts: DataFrame,
    patterns: Mapping[str, str],
    prefilters: Mapping[str, str],
    context_chars: int = 0,
) -> DataFrame:
    """Find the leftmost non-overlapping matches of each pattern in `text`. Patterns must not match the empty string.

    Columns: `doc_id`, `kind`, `value`, `start` and exclusive `end` in code points, and up to `context_chars` characters
    `before` and `after`, truncated at the adjacent match. A document without matches has one row with a null kind. If
    a kind has a SQL predicate in `prefilters`, its pattern only runs on rows that satisfy it.

    Spark returns matches without offsets, so offsets are computed as running sums of the match and gap lengths.
    """
    exprs = [
        _matches_sql(kind, pattern, prefilters.get(kind, "true"), context_chars)
        for kind, pattern in patterns.items()
    ]
    matches = texts.selectExpr("doc_id", f"inline_outer(concat({', '.join(exprs)}))")
    end_sql = "sum(gap + length(value)) OVER (PARTITION BY doc_id, kind ORDER BY place ROWS UNBOUNDED PRECEDING)"
    with_offsets = matches.repartition("doc_id").withColumn("end", F.expr(end_sql))
    return with_offsets.selectExpr(
        "doc_id",
        "kind",
        "value",
        "end - length(value) AS start",
        "end",
        "before",
        "after",
    )


def _matches_sql(kind: str, pattern: str, prefilter: str, context_chars: int) -> str:
    """Build the SQL for a pattern's matches. Each single-element `transform` binds a value so it is evaluated once."""
    regex = sql_text(pattern)
    match_sql = f"({sql_text(kind)}, i, value, length(gaps[i]), right(gaps[i], {context_chars}), left(gaps[i + 1], {context_chars}))"
    structs_sql = (
        f"transform(found, (value, i) -> CAST({match_sql} AS {_MATCH_SCHEMA}))"
    )
    with_gaps_sql = f"transform(array(split(text, {regex})), gaps -> {structs_sql})"
    extract_sql = f"IF({prefilter}, regexp_extract_all(text, {regex}, 0), array())"
    return f"transform(array({extract_sql}), found -> IF(size(found) = 0, array(), {with_gaps_sql}[0]))[0]"


def redact(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Return the documents with each of the `spans` in `findings` replaced by its kind in brackets, such as `[email]`.

    Overlapping spans are merged and labelled with the first span's kind. Other columns and null texts are unchanged.
    """
    deduplicated = deduplicate_by_id(docs).select(
        "doc_id", F.struct(*map(sql_name, docs.columns)).alias("document")
    )
    with_spans = deduplicated.join(
        findings.filter("size(spans) > 0").select("doc_id", "spans"), "doc_id", "left"
    )
    sorted_spans = F.expr(
        "sort_array(transform(spans, span -> struct(span.start, span.end, span.kind)))"
    )
    text = F.col("document.text")
    prepared = F.struct(
        F.encode(text, "UTF-32").alias("wide"),
        sorted_spans.alias("spans"),
        F.sort_array("spans.end").alias("ends"),
    )
    redacted = F.when(
        F.col("spans").isNotNull() & text.isNotNull(),
        F.transform(F.array(prepared), _redact_spans)[0],
    )
    return with_spans.select(
        F.inline(F.array(F.col("document").withField("text", redacted.otherwise(text))))
    )


def _redact_spans(prepared: Column) -> Column:
    """Build the redacted text in linear time. `wide` is fixed-width UTF-32, so gaps can be sliced without scanning.

    Span i overlaps an earlier span if and only if it starts before i spans have ended.
    """
    utf32_text = prepared["wide"]
    ends = prepared["ends"]

    def decode_slice(start: Column, end: Column) -> Column:
        return F.decode(
            F.concat(
                F.lit(_UTF32_BE_BOM),
                F.substr(utf32_text, 4 * start + 1, 4 * (end - start)),
            ),
            "UTF-32",
        )

    def redact_segment(span: Column, i: Column) -> Column:
        prev_end = F.coalesce(F.get(ends, i - 1), F.lit(0))
        segment = F.concat(
            decode_slice(prev_end, span["start"]), F.lit("["), span["kind"], F.lit("]")
        )
        return F.when(span["start"] >= prev_end, segment)

    trailing_text = decode_slice(
        F.element_at(ends, -1), F.shiftright(F.length(utf32_text), 2)
    )
    return F.concat(
        F.array_join(F.transform(prepared["spans"], redact_segment), ""), trailing_text
    )
