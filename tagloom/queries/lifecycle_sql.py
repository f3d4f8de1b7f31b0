"""DuckDB SQL equivalents of the queries in `queries.lifecycle`."""

from tagloom.queries.common_sql import hits, tag_set, to_utc
from tagloom.queries.group_edits_sql import build_replay_ctes

_RECEIVED_AT_UTC = to_utc("received_at")

# Noon in Taipei is 04:00 UTC.
NOON_RUNS = f"""
    WITH RECURSIVE {build_replay_ctes()}, {hits("feature_feed")},
    deliveries AS (SELECT DISTINCT {_RECEIVED_AT_UTC} AS landed FROM feature_feed),
    uploads AS (SELECT DISTINCT object_name, {_RECEIVED_AT_UTC} AS landed FROM group_uploads),
    noons AS (
        SELECT DISTINCT (landed + INTERVAL 8 HOUR)::DATE + to_hours(after_midnight) AS noon
        FROM (FROM deliveries UNION SELECT landed FROM uploads), (VALUES (4), (28)) offsets(after_midnight)),
    seen AS (
        SELECT noon, (SELECT max(landed) FROM deliveries WHERE landed <= noon) AS feed,
            (SELECT count(*) FROM uploads WHERE landed <= noon) AS sheets
        FROM noons),
    runs AS (
        SELECT noon, strftime(noon, '%Y%m%d') AS exec_date,
            IF(feed = lag(feed) OVER (ORDER BY noon), NULL, feed) AS feed_received_at,
            sheets - lag(sheets, 1, 0) OVER (ORDER BY noon) AS uploads_taken
        FROM seen),
    catalogues AS (
        SELECT noon, group_uuid, {tag_set("string_split(cells[1], ',')")} AS listed
        FROM runs JOIN states ON step = 0 OR {_RECEIVED_AT_UTC} <= noon
        QUALIFY step = max(step) OVER (PARTITION BY noon, group_uuid)),
    tagged AS (
        SELECT noon, cust_uuid, list(DISTINCT tag_name) AS held
        FROM runs JOIN hits ON {_RECEIVED_AT_UTC} = feed_received_at GROUP BY ALL),
    assigned AS (
        SELECT noon, IF(max(shared) > 0, first(group_uuid ORDER BY shared DESC, group_uuid), '') AS group_uuid
        FROM (SELECT *, len(list_intersect(held, listed)) AS shared FROM tagged JOIN catalogues USING (noon))
        GROUP BY noon, cust_uuid)
    SELECT exec_date, group_uuid, count(group_uuid) AS logged_rows, feed_received_at, uploads_taken,
        IF(feed_received_at IS NULL, status, true) AS status
    FROM runs LEFT JOIN assigned USING (noon) LEFT JOIN run_status USING (exec_date) GROUP BY ALL"""

ERASURE_COUNTS = """
    WITH present AS (SELECT identifier_id FROM feature_feed WHERE identifier_id IS NOT NULL),
    dated AS (
        SELECT 'customer_tags' AS table_name, exec_date, cust_uuid FROM customer_tags
        UNION ALL SELECT 'assignment_log', left(create_datetime, 8), cust_uuid FROM assignment_log),
    marked AS (
        SELECT *, cust_uuid IS NOT NULL AND cust_uuid NOT IN (FROM present) AND EXISTS (FROM present) AS departed
        FROM dated)
    SELECT table_name, exec_date, count(*) FILTER (NOT departed) AS kept_rows,
        count(*) FILTER (departed) AS erased_rows, count(DISTINCT cust_uuid) FILTER (departed) AS erased_customers
    FROM marked GROUP BY ALL"""
