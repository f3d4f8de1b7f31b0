"""DuckDB SQL equivalents of the queries in `queries.segmentation`."""

from tagloom.queries.common_sql import (
    COMPLETED_CTE,
    IS_FINAL_DELIVERY,
    LATEST_CTE,
    LATEST_MATCHED_CTE,
    build_assignment_ctes,
    day,
    array_join_sql,
    minute,
    segmented,
    tag_set,
)
from tagloom.queries.feed_sql import VALIDATED_LINES_CTE

_LOG_COLUMNS = f"""cust_uuid, IF(cust_uuid IS NULL, '', {array_join_sql("list_sort(tags)")}) AS cust_tags,
        group_uuid, {array_join_sql("stored_tags")} AS group_tags"""

DAILY_SEGMENTS = f"""
    WITH {segmented("feature_feed")}
    SELECT {day("received_at")} AS exec_date, cust_uuid, {array_join_sql("tags")} AS tags, group_uuid
    FROM segmented WHERE {IS_FINAL_DELIVERY}"""

LOG_OF_FEED_FILES = f"""
    WITH {VALIDATED_LINES_CTE},
    intact AS (FROM records WHERE received_at NOT IN (SELECT received_at FROM checked WHERE reason IS NOT NULL)),
    {segmented("intact")}
    SELECT {minute("received_at")} AS create_datetime, {_LOG_COLUMNS} FROM segmented"""

UNINTERRUPTED_LOG_SUMMARY = f"""
    WITH {segmented("feature_feed")}
    SELECT {minute("received_at")} AS create_datetime, group_uuid, count(*) AS logged_rows, true AS status
    FROM segmented GROUP BY ALL"""

REMATCH_LOG = f"WITH {LATEST_MATCHED_CTE} SELECT '202503160030' AS create_datetime, {_LOG_COLUMNS} FROM matched"

BACKFILLED_ASSIGNMENTS = f"""
    WITH {COMPLETED_CTE}, {build_assignment_ctes("matched", "completed")}
    SELECT exec_date, cust_uuid, group_uuid, tag_overlap FROM matched"""

LATEST_SNAPSHOT = f"""
    WITH {LATEST_CTE}
    SELECT exec_date, cust_uuid, {array_join_sql("list_sort(tags)")} AS tags, list_count(latest.tags) AS tag_count
    FROM latest"""

ASSIGNMENT_PREVIEW = f"""
    WITH {LATEST_MATCHED_CTE} SELECT cust_uuid, group_uuid FROM matched ORDER BY cust_uuid NULLS LAST LIMIT 10"""

GROUP_PAIRS = f"""
    WITH {LATEST_MATCHED_CTE}
    SELECT cust_uuid, group_uuid, tag_overlap FROM matched_pairs
    WHERE tag_overlap > 0 AND 4 * tag_overlap >= 3 * len(listed)"""

LOGGED_OVERLAPS = f"""
    SELECT create_datetime, cust_uuid, group_uuid,
        len(list_intersect({tag_set("cust_tags")}, {tag_set("group_tags")})) AS tag_overlap
    FROM assignment_log"""

BEST_LOGGED_GROUPS = f"""
    SELECT create_datetime, cust_uuid,
        IF(max(tag_overlap) > 0, first(group_uuid ORDER BY tag_overlap DESC, group_uuid), '') AS group_uuid,
        max(tag_overlap) AS tag_overlap
    FROM ({LOGGED_OVERLAPS}) GROUP BY create_datetime, cust_uuid"""

RESTATED_LOG = f"""
    WITH {LATEST_CTE}
    SELECT create_datetime, {_LOG_COLUMNS}
    FROM assignment_log LEFT JOIN latest USING (cust_uuid)
        LEFT JOIN (SELECT group_uuid, tags AS stored_tags FROM marketing_groups) USING (group_uuid)"""

UPSERTED_STATUS = f"""
    SELECT exec_date, coalesce(delivered, status) AS status,
        CASE WHEN delivered IS NULL THEN 'kept' WHEN run_status.status IS NULL THEN 'inserted' ELSE 'updated' END
        AS merge_action
    FROM run_status FULL JOIN (SELECT DISTINCT {day("received_at")} AS exec_date, true AS delivered FROM feature_feed)
        USING (exec_date)"""

CURRENT_TAGS = f"""
    WITH {COMPLETED_CTE},
    newest AS (
        SELECT cust_uuid, min(exec_date) AS first_date, max(exec_date) AS last_date, arg_max(tags, exec_date) AS tags
        FROM completed WHERE cust_uuid IS NOT NULL GROUP BY ALL)
    SELECT * REPLACE ({array_join_sql(tag_set("tags"))} AS tags) FROM newest"""
