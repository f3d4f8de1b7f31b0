"""Convert raw feed fields to tag scores. Every transformation is a single projection."""

from collections.abc import Iterable, Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.feed_layout import (
    FEATURES,
    ID_COLUMN,
    MAX_SCORE,
    SCORE_COLUMNS,
    Feature,
    FieldKind,
)
from tagloom.functions.quoting import sql_name, sql_text


def equals_ignore_case_sql(column: str, word: str) -> str:
    """Build a case-insensitive SQL equality check, using an IN list of all case variants to avoid case conversion."""
    case_variants = map("".join, product(*zip(word.lower(), word.upper(), strict=True)))
    return f"{sql_name(column)} IN ({', '.join(map(sql_text, case_variants))})"


def is_true_sql(column: str) -> str:
    """Build a SQL predicate matching 'true', ignoring case. A boolean cast would also accept 'Y', '1' and padded text."""
    return equals_ignore_case_sql(column, "true")


def valid_score_means() -> Column:
    """Build an aggregate expression for the array of means of the 28 numeric scores, ignoring out-of-range values."""
    mean_exprs = (
        f"avg(IF({column} >= 0 AND {column} <= {MAX_SCORE}, {column}, NULL))"
        for column in SCORE_COLUMNS
    )
    return F.expr(f"array({', '.join(mean_exprs)})")


def score_sql(feature: Feature) -> str:
    """Build the SQL expression that computes a feature's tag score from a feed row."""
    column = sql_name(feature.column)
    match feature.kind:
        case FieldKind.SCORE:
            return f"CAST({column} AS bigint)"
        case FieldKind.FLAG:
            return f"IF({is_true_sql(feature.column)}, {MAX_SCORE}L, 0L)"
        case FieldKind.NEGATED_FLAG:
            return f"IF({is_true_sql(feature.column)}, 0L, {MAX_SCORE}L)"
        case FieldKind.CATEGORY if feature.values:
            return f"IF({column} IN ({', '.join(map(sql_text, feature.values))}), {MAX_SCORE}L, 0L)"
        case FieldKind.PRESENCE:
            return f"IF({column} IS NOT NULL, {MAX_SCORE}L, 0L)"
    raise ValueError(f"{feature} does not describe a score.")


def score_features(
    feed: DataFrame,
    keep: Sequence[str] = (),
    features: Sequence[Feature] = FEATURES,
    id_column: str = ID_COLUMN,
) -> DataFrame:
    """Score each feed row, returning the `keep` columns, the id as `cust_uuid`, and a score column named after each tag.

    Binary features score 1000 or 0 and are never null. Numeric scores pass through, even if null or out of range.
    """
    score_exprs = (
        f"{score_sql(feature)} AS {sql_name(feature.tag)}" for feature in features
    )
    return feed.selectExpr(
        *map(sql_name, keep), f"{sql_name(id_column)} AS cust_uuid", *score_exprs
    )


def encode_flags(feed: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace each flag with a score: 1000 for 'true' (case-insensitive), 0 for anything else, including null."""
    return _encode(
        feed, [Feature(column, column, FieldKind.FLAG) for column in columns]
    )


def encode_negated_flags(feed: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add `<column>_na` for each flag: 0 for 'true', 1000 for anything else, including null."""
    return _encode(
        feed,
        [Feature(f"{column}_na", column, FieldKind.NEGATED_FLAG) for column in columns],
    )


def encode_categories(
    feed: DataFrame, match_values: Mapping[str, Iterable[str]]
) -> DataFrame:
    """Replace each category with a score: 1000 if it equals one of the column's `match_values`, otherwise 0."""
    return _encode(
        feed,
        [
            Feature(column, column, FieldKind.CATEGORY, tuple(values))
            for column, values in match_values.items()
        ],
    )


def encode_presence(feed: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace each column with a score: 1000 for any non-null value, including 'false', and 0 for null."""
    return _encode(
        feed, [Feature(column, column, FieldKind.PRESENCE) for column in columns]
    )


def _encode(feed: DataFrame, features: Iterable[Feature]) -> DataFrame:
    column_exprs = {column: sql_name(column) for column in feed.columns}
    column_exprs |= {feature.tag: score_sql(feature) for feature in features}
    return feed.selectExpr(
        *(f"{expr} AS {sql_name(name)}" for name, expr in column_exprs.items())
    )
