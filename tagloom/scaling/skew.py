"""Many-to-one joins that salt hot keys to distribute them across tasks.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle, which is not the case
when one side was just aggregated on the join key.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.functions.quoting import sql_name
from tagloom.scaling import bounded

# Fraction of rows at which a key counts as hot, which allows at most 500 hot keys.
HOT_KEY_FRACTION = 0.002

JoinType = Literal["inner", "left", "left_semi"]


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def build_hot_key_condition(
    df: DataFrame, keys: Sequence[str], support: float = HOT_KEY_FRACTION
) -> Column:
    """Build a predicate matching every key with relative frequency above `support`, and at most 1 / `support` keys.

    Uses a single pass with a fixed-size Misra-Gries summary, so the keys are not shuffled.
    """
    hash_expr = f"xxhash64({', '.join(map(sql_name, keys))})"
    hot_hashes = (
        df.selectExpr(f"{hash_expr} AS digest")
        .freqItems(["digest"], support)
        .first()[0]
    )
    return (
        F.expr(f"{hash_expr} IN ({', '.join(f'{value}L' for value in hot_hashes)})")
        if hot_hashes
        else F.lit(False)
    )


def salted_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: JoinType = "inner"
) -> DataFrame:
    """Join `facts` to `lookup` using null-safe equality, salting the hot keys.

    Hot keys are detected in one pass. Their fact rows are salted by input partition and their lookup rows replicated
    for every salt value; all other keys join as usual.
    """
    is_hot = build_hot_key_condition(facts, keys)
    num_salts = get_shuffle_partitions(facts)

    salted = facts.withColumn(
        "_salt", F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    )
    replicated = lookup.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
    )
    aliases = {key: f"_lookup_{key}" for key in (*keys, "_salt")}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return salted.join(replicated.withColumnsRenamed(aliases), condition, how).drop(
        "_salt", *aliases.values()
    )


def broadcast_or_salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    lookup_size: int,
    keys: Sequence[str],
    how: JoinType = "inner",
) -> DataFrame:
    """Use a broadcast join if `lookup_size`, measured in narrow rows, is small enough; otherwise use a salted join.

    In both cases the join keys are the first columns, null keys never match, and no task gets all rows of a hot key.
    """
    if lookup_size <= bounded.MAX_BROADCAST_KEYS:
        return facts.join(F.broadcast(lookup), list(keys), how)
    non_null_lookup = lookup.filter(
        " AND ".join(f"{sql_name(key)} IS NOT NULL" for key in keys)
    )
    joined = salted_join(facts, non_null_lookup, keys, how)
    return joined.select(*map(sql_name, dict.fromkeys([*keys, *joined.columns])))
