"""Reports on how well the group catalogue fits customers. `customers` always holds one day's `cust_uuid` and `tags`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagloom.feed_layout import ID_COLUMN, SCORE_COLUMNS, TAG_NAMES
from tagloom.functions.quoting import sql_texts
from tagloom.functions.tags import tag_set
from tagloom.functions.text import fingerprint
from tagloom.operators.deliveries import filter_final_deliveries
from tagloom.operators.matching import (
    MatchCriteria,
    GroupMatcher,
    assign_groups,
    get_group_tag_sets,
)
from tagloom.operators.scoring import valid_score_means
from tagloom.operators.tagging import (
    TagBitmask,
    build_threshold_conditions,
    get_min_thresholds,
)


def _tag_sets(customers: DataFrame) -> DataFrame:
    return customers.select("cust_uuid", tag_set("tags").alias("tags"))


def top_groups(customers: DataFrame, groups: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each customer's `top_n` groups by `match_rank`, with the `shared_tags` and the group's `missing_tags`."""
    matched = GroupMatcher(groups).with_matches(
        _tag_sets(customers), MatchCriteria(top=top_n)
    )
    ranked = matched.selectExpr(
        "cust_uuid", "tags", "posexplode(matches) AS (place, found)"
    )
    return (
        ranked.select("cust_uuid", "tags", "place", "found.*")
        .join(get_group_tag_sets(groups), "group_uuid")
        .selectExpr(
            "cust_uuid",
            "place + 1L AS match_rank",
            "group_uuid",
            "tag_overlap",
            "array_intersect(group_tags, tags) AS shared_tags",
            "array_except(group_tags, tags) AS missing_tags",
        )
    )


def jaccard_match(customers: DataFrame, groups: DataFrame) -> DataFrame:
    """Assign each customer to a group by Jaccard `similarity`, which avoids favouring groups with many tags."""
    assigned = GroupMatcher(groups).assign(_tag_sets(customers), relative=True)
    similarity_sql = (
        "tag_overlap / greatest(size(tags) + tag_count - tag_overlap, 1) AS similarity"
    )
    return assigned.selectExpr("cust_uuid", "group_uuid", similarity_sql)


def match_competition_report(customers: DataFrame, groups: DataFrame) -> DataFrame:
    """Count each group's `candidates` (customers sharing a tag with it), `sole_wins`, `ties_won` and `ties_lost`."""
    matcher = GroupMatcher(groups)
    wins = (
        matcher.with_matches(customers, MatchCriteria(leaders_only=True))
        .selectExpr(
            "size(matches) > 1 AS tied",
            "posexplode(sort_array(matches.group_uuid)) AS (place, group_uuid)",
        )
        .groupBy("group_uuid")
        .agg(
            F.expr("count_if(NOT tied) AS sole_wins"),
            F.expr("count_if(tied AND place = 0) AS ties_won"),
            F.expr("count_if(place > 0) AS ties_lost"),
        )
    )
    candidates = matcher.count_matches(customers).withColumnRenamed(
        "customers", "candidates"
    )
    return (
        groups.select("group_uuid")
        .join(candidates, "group_uuid", "left")
        .join(wins, "group_uuid", "left")
        .fillna(0)
    )


def full_and_near_matches(customers: DataFrame, groups: DataFrame) -> DataFrame:
    """For each group and tag, count customers with all its tags (`full_matches`) and those `missing_only_this` tag.

    Near matches are customers with the group's other tags minus the full matches, so both derive from tag set counts.
    """
    group_tag_sets = (
        get_group_tag_sets(groups)
        .withColumn("tag", F.explode("group_tags"))
        .selectExpr(
            "group_uuid",
            "tag",
            "stack(2, true, group_tags, false, array_remove(group_tags, tag)) AS (is_whole, tags)",
        )
        .withColumn("tag_set", F.hex(fingerprint("tags")))
    )
    distinct_sets = group_tag_sets.selectExpr(
        "tag_set AS group_uuid", "tags"
    ).distinct()
    counts = (
        GroupMatcher(distinct_sets)
        .count_matches(customers, MatchCriteria(max_missing=0))
        .toDF("tag_set", "holders")
    )
    customer_count = F.when(
        F.size("tags") == 0, customers.selectExpr("count(*)").scalar()
    ).otherwise(F.zeroifnull("holders"))
    return (
        group_tag_sets.join(counts, "tag_set", "left")
        .withColumn("holders", customer_count)
        .groupBy("group_uuid", "tag")
        .agg(
            F.expr("sum(IF(is_whole, holders, 0)) AS full_matches"),
            F.expr("sum(IF(is_whole, -holders, holders)) AS missing_only_this"),
        )
    )


def unserved_tags(customers: DataFrame, groups: DataFrame) -> DataFrame:
    """Count `holders`, `listing_groups`, `served` (assigned a group with the tag) and `unmatched` per customer tag."""
    catalogue = get_group_tag_sets(groups)
    matched = GroupMatcher(groups).with_matches(
        _tag_sets(customers), MatchCriteria(top=1)
    )
    customer_counts = (
        matched.selectExpr(
            "get(matches, 0).group_uuid AS group_uuid", "explode(tags) AS tag"
        )
        .groupBy("group_uuid", "tag")
        .count()
        .join(catalogue, "group_uuid", "left")
        .groupBy("tag")
        .agg(
            F.expr("sum(count) AS holders"),
            F.expr("sum(IF(array_contains(group_tags, tag), count, 0)) AS served"),
            F.expr("sum(IF(group_uuid IS NULL, count, 0)) AS unmatched"),
        )
    )
    group_counts = (
        catalogue.selectExpr("explode(group_tags) AS tag").groupBy("tag").count()
    )
    return customer_counts.join(group_counts, "tag", "left").selectExpr(
        "tag", "holders", "coalesce(count, 0) AS listing_groups", "served", "unmatched"
    )


def lint_group_tags(
    groups: DataFrame, rules: DataFrame, customers: DataFrame
) -> DataFrame:
    """Validate each group's tags, returning a `holders` count and a `verdict`: 'ok' or why the tag has no matches.

    A group with no tags produces one row with a null tag.
    """
    group_tags = get_group_tag_sets(groups).selectExpr(
        "group_uuid", "explode_outer(group_tags) AS tag"
    )
    customer_counts = (
        customers.select(F.explode(tag_set("tags")).alias("tag")).groupBy("tag").count()
    )
    rule_counts = rules.groupBy(F.col("tag_name").alias("tag")).agg(
        F.expr("count_if(enabled AND threshold IS NOT NULL) AS usable_rules")
    )
    verdict_sql = f"""CASE WHEN tag IS NULL THEN 'no_tags'
                       WHEN NOT array_contains({sql_texts(TAG_NAMES)}, tag) THEN 'unknown_tag'
                       WHEN usable_rules IS NULL THEN 'no_rule'
                       WHEN usable_rules = 0 THEN 'rule_off'
                       WHEN count IS NULL THEN 'no_holders'
                       ELSE 'ok' END"""
    joined = group_tags.join(customer_counts, "tag", "left").join(
        rule_counts, "tag", "left"
    )
    return joined.selectExpr(
        "group_uuid",
        "tag",
        "coalesce(count, 0) AS holders",
        f"{verdict_sql} AS verdict",
    )


def edit_impact(
    customers: DataFrame, groups: DataFrame, edited_groups: DataFrame
) -> DataFrame:
    """Count `customers` per (`from_group`, `to_group`) transition if `edited_groups` replaces the current catalogue."""
    before = assign_groups(customers, groups).selectExpr(
        "cust_uuid", "tags", "group_uuid AS from_group"
    )
    after = assign_groups(before, edited_groups)
    return after.groupBy("from_group", F.col("group_uuid").alias("to_group")).agg(
        F.count("*").alias("customers")
    )


def score_profiles(feed: DataFrame, rules: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the non-null `members` count, `mean_score` and cross-group `overall_mean` for each group and score.

    A member is one customer-day, averaged over its valid values so that extra rows do not add weight. Tags and means
    are computed in the same aggregation to avoid joining the assignments back to the feed.
    """
    tag_bitmask = TagBitmask(build_threshold_conditions(get_min_thresholds(rules)))
    members = (
        filter_final_deliveries(feed)
        .filter(F.col(ID_COLUMN).isNotNull())
        .groupBy("received_at", F.col(ID_COLUMN).alias("cust_uuid"))
        .agg(valid_score_means().alias("means"), *tag_bitmask.aggregates())
        .filter(tag_bitmask.any_set())
        .select("cust_uuid", "means", tag_bitmask.tags().alias("tags"))
    )
    score_window = Window.partitionBy("place")
    return (
        assign_groups(members, groups)
        .selectExpr("group_uuid", "posexplode(means) AS (place, value)")
        .groupBy("group_uuid", "place")
        .agg(F.count("value").alias("members"), F.sum("value").alias("total"))
        .select(
            "group_uuid",
            F.expr(f"{sql_texts(SCORE_COLUMNS)}[place] AS score_name"),
            "members",
            F.try_divide("total", "members").alias("mean_score"),
            F.try_divide(
                F.sum("total").over(score_window), F.sum("members").over(score_window)
            ).alias("overall_mean"),
        )
    )
