"""DuckDB reference SQL for the queries in `queries.feed_reports` that have exact results."""

from tagloom.feed_layout import FEED_COLUMNS, FLAG_COLUMNS, SCORE_COLUMNS, SCORE_TAGS
from tagloom.queries.common_sql import (
    IS_FINAL_DELIVERY,
    build_assignment_ctes,
    day,
    hits,
    segmented,
    unpivot_sql,
    to_utc,
)

_RECEIVED_AT_UTC = f"{to_utc('received_at')} AS received_at"
_UNPIVOTED_FEED = unpivot_sql(
    "feature_feed", "received_at, identifier_id", tuple(FEED_COLUMNS), "{}::VARCHAR"
)
_UNPIVOTED_SCORES = unpivot_sql(
    "feature_feed", "received_at, identifier_id", SCORE_COLUMNS
)
_CUSTOMER_VALUES_CTE = f"""
    customer_values AS (
        SELECT received_at, identifier_id, upper(name) AS tag_name, max(value) AS value
        FROM ({_UNPIVOTED_SCORES}) WHERE identifier_id IS NOT NULL GROUP BY ALL)"""

COLUMN_PROFILES = f"""
    SELECT {_RECEIVED_AT_UTC}, name AS column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
        count(DISTINCT value) AS distinct_count,
        count(*) FILTER (name IN {FLAG_COLUMNS} AND lower(value) NOT IN ('true', 'false')
                         OR name IN {SCORE_COLUMNS} AND try_cast(value AS BIGINT) NOT BETWEEN 0 AND 1000) AS odd_count
    FROM ({_UNPIVOTED_FEED}) GROUP BY ALL"""

CONFLICTING_ROWS = f"""
    WITH sizes AS (
        SELECT received_at, identifier_id, sum(copies)::BIGINT AS row_count, count(*) AS distinct_rows
        FROM (SELECT *, count(*) AS copies FROM feature_feed GROUP BY ALL) GROUP BY ALL),
    conflicts AS (
        SELECT received_at, identifier_id, name FROM (SELECT DISTINCT * FROM ({_UNPIVOTED_FEED}))
        GROUP BY ALL HAVING count(*) > 1)
    SELECT {_RECEIVED_AT_UTC}, identifier_id, row_count, distinct_rows,
        (SELECT coalesce(string_agg(name, ',' ORDER BY name), '') FROM conflicts c
         WHERE c.received_at = s.received_at AND c.identifier_id IS NOT DISTINCT FROM s.identifier_id)
        AS conflicting_columns
    FROM sizes s WHERE row_count > 1"""

SCORE_CHANGES = f"""
    WITH {hits("feature_feed")},
    best AS (
        SELECT cust_uuid, received_at, tag_name, max(score) AS new_score
        FROM long_scores WHERE cust_uuid IS NOT NULL GROUP BY ALL)
    SELECT cust_uuid, {_RECEIVED_AT_UTC}, tag_name,
        lag(new_score) OVER (PARTITION BY cust_uuid, tag_name ORDER BY best.received_at) AS previous_score, new_score
    FROM best QUALIFY previous_score != new_score"""

SCORE_DRIFT = f"""
    WITH binned AS (
        SELECT received_at, name, CASE WHEN value IS NULL THEN 11 WHEN value NOT BETWEEN 0 AND 1000 THEN 10
                                       WHEN value = 1000 THEN 9 ELSE value // 100 END AS own_bin
        FROM ({_UNPIVOTED_SCORES})),
    shares AS (
        SELECT received_at, name, bin, (count(*) FILTER (own_bin = bin) + 1) / (count(*) + 12) AS p
        FROM binned, range(12) bins(bin) GROUP BY ALL),
    paired AS (SELECT *, lag(p) OVER (PARTITION BY name, bin ORDER BY received_at) AS q FROM shares)
    SELECT {_RECEIVED_AT_UTC}, name AS score_name, sum((p - q) * ln(p / q) ORDER BY bin) AS stability_index
    FROM paired WHERE q IS NOT NULL GROUP BY ALL"""

THRESHOLD_SWEEP = f"""
    WITH {_CUSTOMER_VALUES_CTE}
    SELECT {_RECEIVED_AT_UTC}, tag_name, threshold, count(value) AS scored, count(*) FILTER (value >= threshold) AS passing
    FROM customer_values, range(0, 1001, 50) thresholds(threshold) GROUP BY ALL"""

CALIBRATED_THRESHOLDS = f"""
    WITH {_CUSTOMER_VALUES_CTE},
    ranked AS (
        SELECT tag_name, value, count(*) OVER (PARTITION BY tag_name ORDER BY value DESC) AS reaching,
            count(*) OVER (PARTITION BY tag_name) AS total
        FROM customer_values WHERE value IS NOT NULL QUALIFY 10 * reaching >= total)
    SELECT tag_name, coalesce(max(total), 0) AS value_count, max(value) AS proposed_threshold,
        coalesce(arg_max(reaching, value), 0) AS passing,
        (SELECT min(threshold) FROM tag_rules r WHERE enabled AND r.tag_name = tags.tag_name) AS current_threshold
    FROM (SELECT unnest({list(SCORE_TAGS)}) AS tag_name) tags LEFT JOIN ranked USING (tag_name)
    GROUP BY tags.tag_name"""

THRESHOLD_CHANGE_IMPACT = f"""
    WITH {segmented("feature_feed")},
    still_tagged AS (
        SELECT received_at AS delivery, cust_uuid, list(tag_name) AS tags FROM hits
        WHERE tag_name NOT IN {SCORE_TAGS} OR score >= threshold::HUGEINT + 50 GROUP BY ALL),
    {build_assignment_ctes("raised", "still_tagged")}
    SELECT {day("received_at")} AS exec_date, s.group_uuid AS from_group, r.group_uuid AS to_group,
        count(*) AS customers
    FROM segmented s LEFT JOIN raised r ON received_at = delivery AND s.cust_uuid IS NOT DISTINCT FROM r.cust_uuid
    WHERE {IS_FINAL_DELIVERY} GROUP BY ALL"""
