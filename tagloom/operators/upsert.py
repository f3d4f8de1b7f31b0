"""Full-table upserts by key. Parquet has no row-level updates, so each function returns the new table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.functions.tags import tag_set


class RepeatedKey(ValueError):
    """Raised when a source contains duplicate keys, making the upsert ambiguous."""


def require_unique(df: DataFrame, key: str) -> None:
    """Raise `RepeatedKey` if a non-null key occurs more than once."""
    duplicate = (
        df.select(F.col(key).alias("key"))
        .dropna()
        .groupBy("key")
        .count()
        .filter("count > 1")
        .first()
    )
    if duplicate:
        raise RepeatedKey(
            f"{key} {duplicate['key']!r} occurs {duplicate['count']} times."
        )


def upsert_by_key(
    target: DataFrame, source: DataFrame, key: str, check_unique: bool = True
) -> DataFrame:
    """Upsert `source` into `target`, replacing rows with a matching key and inserting the rest.

    Adds `merge_action`: 'updated', 'inserted' or 'kept'. Null keys never match. Disable `check_unique` only if the
    source keys are guaranteed to be unique.
    """
    if check_unique:
        require_unique(source, key)
    old = target.select(key, F.struct(*target.columns).alias("old"))
    new = source.select(key, F.struct(*target.columns).alias("new"))
    action = F.expr(
        "CASE WHEN new IS NULL THEN 'kept' WHEN old IS NULL THEN 'inserted' ELSE 'updated' END"
    )
    merged = old.join(new, key, "full").select(
        F.coalesce("new", "old").alias("row"), action.alias("merge_action")
    )
    return merged.select("row.*", "merge_action")


def upsert_snapshot(current: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Upsert a daily snapshot into the one-row-per-customer table, preserving absent customers and `first_date`."""
    updates = snapshot.filter("cust_uuid IS NOT NULL").select(
        "cust_uuid", "exec_date", tag_set("tags").alias("new_tags")
    )
    return current.join(updates, "cust_uuid", "full").selectExpr(
        "cust_uuid",
        "coalesce(first_date, exec_date) AS first_date",
        "coalesce(exec_date, last_date) AS last_date",
        "coalesce(new_tags, tags) AS tags",
    )
