"""DuckDB batch SQL equivalents of the final tables produced by `queries.streams`."""

from tagloom.queries.common_sql import (
    COMPLETED_CTE,
    array_join_sql,
    segmented,
    tag_set,
    to_utc,
)
from tagloom.queries.group_edits_sql import build_authors_cte, build_replay_ctes

CURRENT_SEGMENTS = f"""
    WITH {segmented("feature_feed")}
    SELECT cust_uuid, {to_utc("received_at")} AS received_at, {array_join_sql("tagged.tags")} AS tags, group_uuid
    FROM (SELECT cust_uuid, max(received_at) AS received_at FROM scores WHERE cust_uuid IS NOT NULL GROUP BY ALL)
        LEFT JOIN tagged USING (cust_uuid, received_at) LEFT JOIN segmented USING (cust_uuid, received_at)"""

TAG_EVENTS = f"""
    WITH {COMPLETED_CTE},
    compared AS (
        SELECT exec_date, cust_uuid, held, lag(held) OVER (PARTITION BY cust_uuid ORDER BY exec_date) AS earlier
        FROM (SELECT *, {tag_set("tags")} AS held FROM completed WHERE cust_uuid IS NOT NULL))
    SELECT exec_date, cust_uuid, tag, IF(list_contains(held, tag), 'gained', 'lost') AS change_kind
    FROM (SELECT *, unnest(held || earlier) AS tag FROM compared WHERE earlier IS NOT NULL)
    WHERE list_contains(held, tag) != list_contains(earlier, tag)"""

DISTINCT_GROUP_SIZES = """
    SELECT create_datetime, group_uuid, count(DISTINCT cust_uuid) AS customers
    FROM assignment_log WHERE cust_uuid IS NOT NULL GROUP BY ALL"""

CATALOGUE_WITH_LAST_UPLOAD = f"""
    WITH RECURSIVE {build_replay_ctes()} SELECT * EXCLUDE (received_at), {to_utc("received_at")} AS last_upload_at FROM merged"""

RECENT_UPLOAD_AUTHORS = f"""
    WITH {build_authors_cte("epoch_us(received_at) - epoch_us(logged_at) <= 3600000000")}
    SELECT object_name, {to_utc("received_at")} AS received_at, executor, logged_at IS NOT NULL AS attributed
    FROM authors"""

EDITOR_SESSIONS = f"""
    WITH entries AS (
        SELECT DISTINCT entry_id, {to_utc("logged_at")} AS logged_at, proto_payload.method_name,
            proto_payload.authentication_info.principal_email AS executor
        FROM upload_events WHERE resource.labels.bucket_name = 'group-sheets' AND executor != ''),
    paused AS (
        SELECT *,
            logged_at > lag(logged_at) OVER (PARTITION BY executor ORDER BY logged_at) + INTERVAL 30 MINUTE AS opens
        FROM entries),
    numbered AS (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY executor ORDER BY logged_at) AS session FROM paused)
    SELECT executor, min(logged_at) AS started_at, max(logged_at) AS ended_at, count(*) AS entries,
        count(*) FILTER (method_name = 'storage.objects.create') AS creations
    FROM numbered GROUP BY executor, session"""

REQUEST_DEADLINES = f"""
    SELECT q.request_id, {to_utc("created_at")} AS created_at, {to_utc("min(finished_at)")} AS answered_at,
        count(finished_at) = 0 AS missed
    FROM model_requests q LEFT JOIN model_responses a ON a.request_id = q.request_id AND error_text IS NULL
        AND epoch_us(finished_at) - epoch_us(created_at) BETWEEN 0 AND 900000000
    GROUP BY q.request_id, q.created_at"""
