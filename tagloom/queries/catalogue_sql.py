"""DuckDB reference SQL for `queries.catalogue`."""

from tagloom.feed_layout import SCORE_COLUMNS, TAG_NAMES
from tagloom.queries.common_sql import (
    IS_FINAL_DELIVERY,
    LATEST_CTE,
    LATEST_MATCHED_CTE,
    build_assignment_ctes,
    array_join_sql,
    segmented,
    unpivot_sql,
    tag_set,
)
from tagloom.queries.group_edits_sql import build_replay_ctes

_AUDIENCES_CTE = f"""{LATEST_MATCHED_CTE},
    audiences AS (
        SELECT customer_no, group_uuid, count(*) OVER (PARTITION BY group_uuid) AS size
        FROM matched_pairs WHERE tag_overlap > 0 AND 2 * tag_overlap >= len(listed)),
    shares AS (
        SELECT a.group_uuid AS group_a, b.group_uuid AS group_b, a.size AS audience_a, b.size AS audience_b,
            count(*) AS shared
        FROM audiences a JOIN audiences b USING (customer_no) GROUP BY ALL)"""

TOP_GROUPS = f"""
    WITH {LATEST_MATCHED_CTE}
    SELECT cust_uuid, row_number() OVER (PARTITION BY customer_no ORDER BY tag_overlap DESC, group_uuid) AS match_rank,
        group_uuid, tag_overlap, {array_join_sql("list_sort(list_intersect(held, listed))")} AS shared_tags,
        {array_join_sql("list_filter(listed, lambda tag: NOT list_contains(held, tag))")} AS missing_tags
    FROM matched_pairs WHERE tag_overlap > 0 QUALIFY match_rank <= 3"""

JACCARD_MATCHES = f"""
    WITH {LATEST_MATCHED_CTE}
    SELECT cust_uuid, IF(tag_overlap > 0, group_uuid, '') AS group_uuid,
        IF(tag_overlap > 0, tag_overlap / len(list_distinct(held || listed)), 0) AS similarity
    FROM matched_pairs
    QUALIFY row_number() OVER (PARTITION BY customer_no ORDER BY similarity DESC, matched_pairs.group_uuid) = 1"""

GROUP_COMPETITION = f"""
    WITH {LATEST_MATCHED_CTE},
    candidates AS (
        SELECT customer_no, group_uuid, tag_overlap = max(tag_overlap) OVER (PARTITION BY customer_no) AS leads,
            count(*) OVER peers AS leaders, group_uuid = min(group_uuid) OVER peers AS smallest
        FROM matched_pairs WHERE tag_overlap > 0 WINDOW peers AS (PARTITION BY customer_no, tag_overlap))
    SELECT group_uuid, count(customer_no) AS candidates, count(*) FILTER (leads AND leaders = 1) AS sole_wins,
        count(*) FILTER (leads AND leaders > 1 AND smallest) AS ties_won,
        count(*) FILTER (leads AND NOT smallest) AS ties_lost
    FROM marketing_groups LEFT JOIN candidates USING (group_uuid) GROUP BY group_uuid"""

FULL_AND_NEAR_MATCHES = f"""
    WITH {LATEST_MATCHED_CTE}
    SELECT group_uuid, tag, count(*) FILTER (tag_overlap = len(listed)) AS full_matches,
        count(*) FILTER (tag_overlap = len(listed) - 1 AND NOT list_contains(held, tag)) AS missing_only_this
    FROM (SELECT group_uuid, unnest({tag_set("tags")}) AS tag FROM marketing_groups)
        LEFT JOIN matched_pairs USING (group_uuid)
    GROUP BY ALL"""

TAG_COVERAGE = f"""
    WITH {LATEST_MATCHED_CTE},
    listings AS (SELECT unnest({tag_set("tags")}) AS tag FROM marketing_groups),
    holdings AS (
        SELECT unnest({tag_set("latest.tags")}) AS tag, listed, coalesce(tag_overlap, 0) AS tag_overlap
        FROM latest LEFT JOIN matched ON latest.cust_uuid IS NOT DISTINCT FROM matched.cust_uuid)
    SELECT tag, count(*) AS holders, (SELECT count(*) FROM listings l WHERE l.tag = holdings.tag) AS listing_groups,
        count(*) FILTER (list_contains(listed, tag)) AS served, count(*) FILTER (tag_overlap = 0) AS unmatched
    FROM holdings GROUP BY tag"""

GROUP_TAG_VERDICTS = f"""
    WITH {LATEST_CTE}, holdings AS (SELECT unnest({tag_set("tags")}) AS held FROM latest),
    counted AS (
        SELECT group_uuid, tag, (SELECT count(*) FROM holdings WHERE held = tag) AS holders
        FROM (SELECT group_uuid, unnest(coalesce(nullif({tag_set("tags")}, []), [NULL])) AS tag FROM marketing_groups))
    SELECT *, CASE WHEN tag IS NULL THEN 'no_tags' WHEN tag NOT IN {TAG_NAMES} THEN 'unknown_tag'
        WHEN NOT EXISTS (FROM tag_rules WHERE tag_name = tag) THEN 'no_rule'
        WHEN NOT EXISTS (FROM tag_rules WHERE tag_name = tag AND enabled AND threshold IS NOT NULL) THEN 'rule_off'
        WHEN holders = 0 THEN 'no_holders' ELSE 'ok' END AS verdict
    FROM counted"""

EDIT_IMPACT = f"""
    WITH RECURSIVE {build_replay_ctes()}, {LATEST_MATCHED_CTE},
    edited_groups AS (SELECT group_uuid, string_split(tags, ',') AS tags FROM merged),
    {build_assignment_ctes("edited", "latest", "edited_groups")}
    SELECT matched.group_uuid AS from_group, edited.group_uuid AS to_group, count(*) AS customers
    FROM matched JOIN edited ON matched.cust_uuid IS NOT DISTINCT FROM edited.cust_uuid GROUP BY ALL"""

GROUP_SCORE_PROFILES = f"""
    WITH {segmented("feature_feed")},
    member_values AS (
        SELECT received_at, cust_uuid, group_uuid, name, avg(value) FILTER (value BETWEEN 0 AND 1000) AS value
        FROM ({unpivot_sql("feature_feed", "received_at, identifier_id AS cust_uuid", SCORE_COLUMNS)})
            JOIN segmented USING (received_at, cust_uuid)
        WHERE {IS_FINAL_DELIVERY} GROUP BY ALL)
    SELECT group_uuid, name AS score_name, count(value) AS members, avg(value) AS mean_score,
        (SELECT avg(value) FROM member_values everyone WHERE everyone.name = own.name) AS overall_mean
    FROM member_values own GROUP BY group_uuid, name"""

AUDIENCE_OVERLAPS = f"""
    WITH {_AUDIENCES_CTE}
    SELECT *, shared / (audience_a + audience_b - shared) AS similarity FROM shares WHERE group_a < group_b"""

GROUP_COMPONENTS = f"""
    WITH RECURSIVE {_AUDIENCES_CTE},
    reachable AS (
        SELECT group_uuid, group_uuid AS relative FROM marketing_groups
        UNION
        SELECT group_uuid, group_b FROM reachable JOIN shares ON group_a = relative
        WHERE 5 * shared >= 3 * (audience_a + audience_b - shared))
    SELECT group_uuid, min(relative) AS family_id, count(*) AS family_size FROM reachable GROUP BY ALL"""

GREEDY_COVER = f"""
    WITH RECURSIVE {_AUDIENCES_CTE},
    members AS (SELECT group_uuid, list(customer_no) AS audience FROM audiences GROUP BY ALL),
    picks AS (
        SELECT 0::BIGINT AS pick_no, NULL::VARCHAR AS group_uuid, 0::BIGINT AS added, []::BIGINT[] AS reached
        UNION ALL
        (SELECT pick_no + 1, members.group_uuid, list_unique(reached || audience)::BIGINT - len(reached) AS gain,
             list_distinct(reached || audience)
         FROM picks, members WHERE pick_no < 20 AND gain > 0 ORDER BY gain DESC, members.group_uuid LIMIT 1))
    SELECT pick_no, group_uuid, added, len(reached) AS covered FROM picks WHERE pick_no > 0"""
