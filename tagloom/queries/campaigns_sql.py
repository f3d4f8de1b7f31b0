"""DuckDB reference SQL for the queries in `queries.campaigns` whose results can be specified exactly."""

from tagloom.queries.common_sql import (
    COMPLETED_CTE,
    LATEST_CTE,
    LATEST_MATCHED_CTE,
    build_assignment_ctes,
    array_join_sql,
    strip_sql,
    tag_set,
)

_FREQUENT_ITEMSETS_CTE = f"""{LATEST_CTE},
    total AS (SELECT count(*) AS customers FROM latest),
    singles AS (
        SELECT tag, list(coalesce('id ' || cust_uuid, 'no id')) AS ids
        FROM (SELECT cust_uuid, unnest({tag_set("tags")}) AS tag FROM latest) GROUP BY ALL),
    frequent AS (
        SELECT [tag] AS tags, ids FROM singles, total WHERE len(ids) >= 10 AND 50 * len(ids) >= customers
        UNION ALL
        SELECT tags || [tag], list_intersect(frequent.ids, singles.ids) AS common
        FROM frequent JOIN singles ON tag > tags[-1], total
        WHERE len(common) >= 10 AND 50 * len(common) >= customers)"""

CONTACTABLE_CUSTOMERS = f"""
    WITH {LATEST_MATCHED_CTE}
    SELECT cust_uuid, group_uuid, marketing_copy FROM matched JOIN marketing_groups USING (group_uuid)
    WHERE cust_uuid != '00000000-0000-0000-0000-000000000000'
        AND NOT list_has_any(held, ['I_DONTMKT', 'I_MKTBLACKLIST'])
        AND {strip_sql("marketing_copy")} != ''"""

ASSIGNMENT_CHANGES = f"""
    WITH {COMPLETED_CTE},
    aged AS (SELECT *, max(day_no) OVER () - day_no AS age FROM completed QUALIFY age < 2 AND cust_uuid IS NOT NULL),
    {build_assignment_ctes("matched", "aged")},
    compared AS (
        SELECT cust_uuid, min(group_uuid) FILTER (age = 1) AS previous_group,
            min(group_uuid) FILTER (age = 0) AS new_group
        FROM matched GROUP BY ALL)
    SELECT cust_uuid,
        CASE WHEN previous_group IS NULL THEN 'insert' WHEN new_group IS NULL THEN 'delete' ELSE 'update' END
        AS change_kind, previous_group, new_group
    FROM compared WHERE previous_group IS DISTINCT FROM new_group"""

FREQUENT_TAG_SETS = f"""
    WITH RECURSIVE {_FREQUENT_ITEMSETS_CTE}
    SELECT {array_join_sql("tags")} AS tags, len(frequent.tags) AS tag_count, len(ids) AS holders FROM frequent"""

ASSOCIATION_RULES = f"""
    WITH RECURSIVE {_FREQUENT_ITEMSETS_CTE}, whole AS (SELECT tags, unnest(tags) AS tag, len(ids) AS holders FROM frequent)
    SELECT {array_join_sql("given.tags")} AS given_tags, whole.tag AS implied_tag, holders,
        holders / len(given.ids) AS confidence,
        confidence / (len(singles.ids) / customers) AS lift
    FROM whole JOIN frequent given ON given.tags = list_filter(whole.tags, lambda other: other != whole.tag)
        JOIN singles ON singles.tag = whole.tag, total
    WHERE 4 * holders >= 3 * len(given.ids)"""
