"""Recommend the tags a customer is most likely to gain next.

A lapsed tag (one the customer held and then lost) is probably still near its threshold, so it is scored by its
historical return rate. Any other tag is scored by its historical gain rate times the customer's *affinity*: the tag's
mean co-occurrence lift over the customer's current tags. Affinity requires only one daily snapshot.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagloom.functions.quoting import sql_texts
from tagloom.functions.tags import or_empty, tag_set
from tagloom.operators.snapshots import filter_by_days
from tagloom.scaling.bounded import broadcast_if_small
from tagloom.scaling.cooccurrence import count_cooccurrences
from tagloom.scaling.scratch import checkpoint_df

# Rates are smoothed towards a prior with this pseudo-count. The prior gain rate is proportional to tag popularity.
_PRIOR_WEIGHT = 20
_PRIOR_RETURN_RATE = 0.1
_PRIOR_GAINS_PER_HOLDER = 0.02


@dataclass(frozen=True)
class Recommendations:
    """Recommended tags per `cust_uuid`, best first, from the `model` and from a `popularity` baseline."""

    lists: DataFrame

    def ranked(self) -> DataFrame:
        """Return the model's recommendations as rows of `cust_uuid`, 1-based `tag_rank` and `tag`."""
        exploded = self.lists.selectExpr(
            "cust_uuid", "posexplode(model) AS (place, tag)"
        )
        return exploded.selectExpr("cust_uuid", "place + 1L AS tag_rank", "tag")

    def hits(self, later_snapshot: DataFrame) -> dict[str, int]:
        """Count the recommended tags that customers hold in a later snapshot, for the model and for the baseline."""
        outcomes = self.lists.join(
            later_snapshot.select("cust_uuid", tag_set("tags").alias("held")),
            "cust_uuid",
        )
        counts = (
            f"coalesce(sum(size(array_intersect({col}, held))), 0) AS {col}"
            for col in ("model", "popularity")
        )
        return outcomes.selectExpr(*counts).first().asDict()


def recommend_tags(
    snapshots: DataFrame, days: Sequence[str], top_k: int = 5
) -> Recommendations:
    """Train on `days` and recommend to each customer on the last day up to `top_k` tags that only others hold."""
    history = checkpoint_df(tag_history(filter_by_days(snapshots, days)))
    latest = filter_by_days(history, days[-1:])
    rates = checkpoint_df(
        _gain_rates(
            history.filter("cust_uuid IS NOT NULL AND next IS NOT NULL"), latest
        )
    )
    rules_expr = "stack(2, item_a, item_b, both / count_a, item_b, item_a, both / count_b) AS (held, tag, together)"
    association_rules = checkpoint_df(
        count_cooccurrences(latest, "tags").selectExpr(rules_expr)
    )

    # The popularity ranking is the same for all customers, so only its top entries need to be collected.
    num_popular = top_k + (latest.selectExpr("max(size(tags))").first()[0] or 0)
    popular_tags = sql_texts(
        row.tag for row in rates.orderBy(F.desc("share"), "tag").take(num_popular)
    )
    customers = latest.filter("cust_uuid IS NOT NULL").selectExpr(
        "*", f"slice(array_except({popular_tags}, tags), 1, {top_k}) AS popularity"
    )

    associated_tags = (
        customers.selectExpr(
            "cust_uuid", "size(tags) AS tag_count", "explode(tags) AS held"
        )
        .join(broadcast_if_small(association_rules, association_rules.count()), "held")
        .selectExpr(
            "cust_uuid",
            "tag",
            "together / tag_count AS expected",
            "false AS holds",
            "false AS had_lapsed",
        )
    )
    tag_flags = customers.withColumn(
        "tag", F.explode(F.concat("tags", "lapsed", "popularity"))
    ).selectExpr(
        "cust_uuid",
        "tag",
        "0D",
        "array_contains(tags, tag)",
        "array_contains(lapsed, tag)",
    )
    candidates = (
        associated_tags.union(tag_flags)
        .groupBy("cust_uuid", "tag")
        .agg(
            F.sum("expected").alias("expected"),
            *(F.bool_or(flag).alias(flag) for flag in ("holds", "had_lapsed")),
        )
        .filter("NOT holds")
    )
    sort_key = "struct(-IF(had_lapsed, return_rate, gain_rate * rint(expected * 1e9) / 1e9 / share), -share, tag)"
    top_tags = F.expr(
        f"slice(sort_array(collect_list({sort_key})).tag, 1, {top_k}) AS model"
    )
    ranked = (
        candidates.join(broadcast_if_small(rates, rates.count()), "tag")
        .groupBy("cust_uuid")
        .agg(top_tags)
    )
    return Recommendations(
        checkpoint_df(
            ranked.join(customers.select("cust_uuid", "popularity"), "cust_uuid")
        )
    )


def tag_history(snapshots: DataFrame) -> DataFrame:
    """Normalize `tags`, then add `lapsed` (tags held earlier but not now) and `next` (the customer's next tag set)."""
    normalized = snapshots.withColumn("tags", tag_set("tags"))
    first_seen = (
        normalized.withColumn("tag", F.explode("tags"))
        .groupBy("cust_uuid", "tag")
        .agg(F.min("exec_date").alias("since"))
        .groupBy("cust_uuid")
        .agg(F.collect_list(F.struct("tag", "since")).alias("ever"))
    )
    lapsed_tags = F.expr(
        "array_except(filter(ever, once -> once.since < exec_date).tag, tags)"
    )
    next_tags = F.lead("tags").over(
        Window.partitionBy("cust_uuid").orderBy("exec_date")
    )
    joined = normalized.join(first_seen, "cust_uuid", "left")
    return joined.withColumns(
        {"lapsed": or_empty(lapsed_tags), "next": next_tags}
    ).drop("ever")


def _gain_rates(transitions: DataFrame, latest: DataFrame) -> DataFrame:
    """For each tag in `latest`, compute its holder `share`, `return_rate` after a lapse and first-time `gain_rate`."""
    transition_counts = (
        transitions.selectExpr(
            "explode(array_union(concat(tags, lapsed), next)) AS tag",
            "tags",
            "lapsed",
            "next",
        )
        .selectExpr(
            "tag",
            "array_contains(tags, tag) AS held",
            "array_contains(lapsed, tag) AS had_lapsed",
            "array_contains(next, tag) AS held_next",
        )
        .groupBy("tag")
        .agg(
            F.expr("count_if(held OR had_lapsed) AS familiar"),
            F.expr("count_if(NOT held AND NOT had_lapsed) AS gains"),
            F.expr("count_if(had_lapsed) AS lapses"),
            F.expr("count_if(had_lapsed AND held_next) AS returns"),
        )
    )
    num_customers, num_transitions = (
        df.selectExpr("count(*)").scalar() for df in (latest, transitions)
    )
    holder_counts = latest.selectExpr("explode(tags) AS tag").groupBy("tag").count()
    share = F.col("count") / num_customers
    prior = share * _PRIOR_GAINS_PER_HOLDER
    gain_rate = (F.col("gains") + prior * _PRIOR_WEIGHT) / (
        num_transitions - F.col("familiar") + _PRIOR_WEIGHT
    )
    return_rate = (F.col("returns") + _PRIOR_RETURN_RATE * _PRIOR_WEIGHT) / (
        F.col("lapses") + _PRIOR_WEIGHT
    )
    stats = holder_counts.join(transition_counts, "tag", "left").fillna(0)
    return stats.select(
        "tag",
        share.alias("share"),
        gain_rate.alias("gain_rate"),
        return_rate.alias("return_rate"),
    )
