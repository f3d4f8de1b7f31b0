"""Validate generated copy against the checks that implement its group's compliance rule.

The caller maintains the checks as a table with `check_id`, the exact `compliance` text, and a `kind`.

- 'banned': none of the `phrases` may occur. 'required': at least one of them must.
- 'max_length': the text has at most `max_chars` characters, excluding leading and trailing whitespace.
- Any other kind, or a check missing its phrases or limit, requires manual review.

Phrases are matched literally, ignoring case, character width and line wrapping. They do not match inside a longer
Latin word or number.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.functions.tags import or_empty
from tagloom.functions.text import or_blank, strip
from tagloom.scaling.skew import salted_join

_ASCII = "".join(map(chr, range(0x21, 0x7F)))
_FULL_WIDTH = "".join(map(chr, range(0xFF01, 0xFF5F)))


def review_copy(
    copy_df: DataFrame, groups_df: DataFrame, checks_df: DataFrame
) -> DataFrame:
    """Add a `verdict` and `failed_checks` (ids, sorted ascending) to rows with a `group_uuid` and `copy_text`.

    Copy is 'rejected' if it fails a check or is blank. It is 'approved' only if its group has no rule, or the rule has
    checks that can all be evaluated automatically. Everything else, including an unknown group, gets 'manual_check'.
    """
    rules_df = groups_df.select("group_uuid", "compliance").join(
        _compile_checks_by_rule(checks_df), "compliance", "left"
    )
    is_decidable = (or_blank(strip("compliance")) == "") | F.col("all_decidable")
    rules_df = rules_df.select("group_uuid", "tests", is_decidable.alias("decidable"))

    def fails_check(check: Column) -> Column:
        is_too_long = F.length(strip("copy_text")) > check.max_chars
        has_match = F.regexp_like("folded", check.pattern)
        return F.when(check.kind == "max_length", is_too_long).otherwise(
            has_match == (check.kind == "banned")
        )

    verdict_sql = """CASE WHEN size(failed_checks) > 0 OR folded = '' THEN 'rejected'
                      WHEN decidable THEN 'approved' ELSE 'manual_check' END AS verdict"""
    return (
        salted_join(copy_df, rules_df, ["group_uuid"], "left")
        .withColumn("folded", _normalize_text(or_blank("copy_text")))
        .withColumn(
            "failed_checks",
            F.coalesce(
                F.sort_array(F.filter("tests", fails_check).check_id), F.array()
            ),
        )
        .selectExpr(*copy_df.columns, verdict_sql, "failed_checks")
    )


def _normalize_text(text: Column) -> Column:
    return F.regexp_replace(
        F.lower(F.translate(strip(text), _FULL_WIDTH, _ASCII)), r"(?U)\s+", " "
    )


def _build_phrase_regex(phrase: Column) -> Column:
    escaped = F.regexp_replace(phrase, r"\p{Punct}", r"\\$0")
    starts_alnum = phrase.rlike("^[a-z0-9]")
    ends_alnum = phrase.rlike("[a-z0-9]$")
    return F.concat_ws(
        "",
        F.when(starts_alnum, "(?<![a-z0-9])"),
        escaped,
        F.when(ends_alnum, "(?![a-z0-9])"),
    )


def _compile_checks_by_rule(checks_df: DataFrame) -> DataFrame:
    phrases = F.filter(
        F.transform(or_empty("phrases"), _normalize_text), lambda phrase: phrase != ""
    )
    compiled_df = checks_df.withColumn(
        "pattern", F.array_join(F.transform(phrases, _build_phrase_regex), "|")
    )
    decidable_sql = "kind IN ('banned', 'required') AND pattern != '' OR kind = 'max_length' AND max_chars IS NOT NULL"
    return compiled_df.groupBy("compliance").agg(
        F.expr(
            f"collect_list(IF({decidable_sql}, struct(check_id, kind, pattern, max_chars), NULL)) AS tests"
        ),
        F.expr(f"count_if({decidable_sql}) = count(*) AS all_decidable"),
    )
