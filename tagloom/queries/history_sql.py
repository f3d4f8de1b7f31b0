"""DuckDB reference SQL for the queries in `queries.history` that have exact results."""

from tagloom.queries.common_sql import COMPLETED_CTE, day, tag_set

_HOLDINGS_CTE = f"""{COMPLETED_CTE},
    days AS (SELECT exec_date, count(*) AS customers FROM completed GROUP BY ALL),
    holdings AS (SELECT exec_date, day_no, cust_uuid, unnest({tag_set("tags")}) AS tag FROM completed),
    reach AS (SELECT exec_date, tag, count(*) AS n FROM holdings GROUP BY ALL)"""

_APPEARANCES_CTE = """
    appearances AS (
        SELECT create_datetime, cust_uuid, min(group_uuid) AS group_uuid,
            dense_rank() OVER (ORDER BY create_datetime) AS run_no
        FROM assignment_log WHERE cust_uuid IS NOT NULL GROUP BY create_datetime, cust_uuid),
    runs AS (SELECT create_datetime, run_no, count(*) AS size FROM appearances GROUP BY ALL)"""

DAILY_TAG_REACH = f"""
    WITH {_HOLDINGS_CTE}
    SELECT exec_date, tag, coalesce(n, 0) AS holders, holders / customers AS share,
        holders - lag(holders) OVER (PARTITION BY tag ORDER BY exec_date) AS holders_change
    FROM (FROM days, (SELECT DISTINCT tag FROM reach)) LEFT JOIN reach USING (exec_date, tag)"""

TAG_PAIRS = f"""
    WITH {_HOLDINGS_CTE}, sized AS (FROM holdings JOIN reach USING (exec_date, tag) JOIN days USING (exec_date))
    SELECT a.exec_date, a.tag AS tag_a, b.tag AS tag_b, count(*) AS holders,
        count(*) * min(a.customers) / min(a.n * b.n) AS lift
    FROM sized a JOIN sized b ON a.exec_date = b.exec_date AND a.cust_uuid IS NOT DISTINCT FROM b.cust_uuid
    WHERE a.tag < b.tag GROUP BY ALL"""

TAG_STREAKS = f"""
    WITH {_HOLDINGS_CTE},
    numbered AS (
        SELECT *, day_no - row_number() OVER (PARTITION BY cust_uuid, tag ORDER BY day_no) AS spell
        FROM holdings WHERE cust_uuid IS NOT NULL)
    SELECT cust_uuid, tag, min(exec_date) AS first_date, max(exec_date) AS last_date, count(*) AS day_count,
        max(exec_date) = (SELECT max(exec_date) FROM days) AS ongoing
    FROM numbered GROUP BY cust_uuid, tag, spell"""

GROUP_SIZES = f"""
    WITH {_APPEARANCES_CTE},
    sizes AS (
        SELECT create_datetime, group_uuid, size, count(cust_uuid) AS customers
        FROM (FROM runs, (SELECT DISTINCT group_uuid FROM appearances))
            LEFT JOIN appearances USING (create_datetime, group_uuid)
        GROUP BY ALL)
    SELECT create_datetime, group_uuid, customers, customers / size AS share,
        customers - lag(customers) OVER (PARTITION BY group_uuid ORDER BY create_datetime) AS customers_change
    FROM sizes"""

GROUP_TRANSITIONS = f"""
    WITH {_APPEARANCES_CTE}
    SELECT runs.create_datetime, earlier.group_uuid AS from_group, later.group_uuid AS to_group, count(*) AS customers
    FROM appearances earlier FULL JOIN appearances later
            ON later.cust_uuid = earlier.cust_uuid AND later.run_no = earlier.run_no + 1
        JOIN runs ON runs.run_no = coalesce(later.run_no, earlier.run_no + 1)
    WHERE runs.run_no > 1 GROUP BY ALL"""

ASSIGNMENT_PERIODS = f"""
    WITH {_APPEARANCES_CTE},
    numbered AS (
        SELECT *, row_number() OVER (PARTITION BY cust_uuid ORDER BY run_no)
            - row_number() OVER (PARTITION BY cust_uuid, group_uuid ORDER BY run_no) AS stay
        FROM appearances)
    SELECT cust_uuid, group_uuid, min(create_datetime) AS valid_from,
        lead(min(create_datetime)) OVER (PARTITION BY cust_uuid ORDER BY min(create_datetime)) AS valid_to,
        count(*) AS run_count
    FROM numbered GROUP BY cust_uuid, group_uuid, stay"""

GROUP_RETENTION = f"""
    WITH {_APPEARANCES_CTE},
    starts AS (FROM appearances QUALIFY run_no = min(run_no) OVER (PARTITION BY cust_uuid)),
    followed AS (
        SELECT s.create_datetime AS cohort_run, s.group_uuid, runs.run_no - s.run_no AS runs_later,
            (SELECT count(*) FROM appearances a WHERE a.cust_uuid = s.cust_uuid AND a.group_uuid = s.group_uuid
                AND a.run_no <= runs.run_no) AS runs_in_group
        FROM starts s JOIN runs ON runs.run_no >= s.run_no)
    SELECT cohort_run, group_uuid, runs_later, count(*) AS cohort_size,
        count(*) FILTER (runs_in_group = runs_later + 1) AS retained
    FROM followed GROUP BY ALL"""

LOG_VIOLATIONS = f"""
    WITH checked AS (
        SELECT create_datetime, cust_uuid, group_uuid != '' AS matched, present.group_uuid IS NULL AS retired,
            {tag_set("cust_tags")} AS held, {tag_set("group_tags")} AS listed, {tag_set("tags")} AS listed_now,
            row_number() OVER customer AS copy_no, count(DISTINCT group_uuid) OVER customer AS groups_logged
        FROM assignment_log LEFT JOIN marketing_groups present USING (group_uuid)
        WINDOW customer AS (PARTITION BY create_datetime, cust_uuid))
    SELECT create_datetime, count(*) AS log_rows, count(*) FILTER (copy_no > 1) AS surplus_rows,
        count(*) FILTER (copy_no = 1 AND groups_logged > 1) AS conflicting_customers,
        count(*) FILTER (matched AND NOT list_has_any(held, listed)) AS unjustified_rows,
        count(*) FILTER (matched AND retired) AS retired_rows,
        count(*) FILTER (matched AND NOT retired AND listed != listed_now) AS outdated_rows
    FROM checked GROUP BY ALL"""

OPTED_OUT_MEMBERS = f"""
    SELECT create_datetime, group_uuid, count(DISTINCT cust_uuid) AS customers,
        count(DISTINCT cust_uuid) FILTER (list_has_any(held, ['I_DONTMKT', 'I_MKTBLACKLIST'])) AS opted_out
    FROM (SELECT *, {tag_set("cust_tags")} AS held FROM assignment_log)
    WHERE cust_uuid IS NOT NULL AND group_uuid != '' GROUP BY ALL"""

COMPACTED_LOG_SIZES = """
    SELECT left(create_datetime, 8) AS log_date, group_uuid,
        count(DISTINCT (create_datetime, cust_uuid, coalesce(cust_tags, []), coalesce(group_tags, []))) AS stored_rows,
        count(*) AS original_rows
    FROM assignment_log GROUP BY ALL"""

DAILY_RECONCILIATION = f"""
    WITH counted AS (
        SELECT exec_date, status,
            coalesce(s, 0) AS snapshot_rows, coalesce(l, 0) AS log_rows, coalesce(f, 0) AS feed_rows
        FROM run_status
            FULL JOIN (SELECT exec_date, count(*) AS s FROM customer_tags GROUP BY ALL) USING (exec_date)
            FULL JOIN (SELECT left(create_datetime, 8) AS exec_date, count(*) AS l FROM assignment_log GROUP BY ALL)
                USING (exec_date)
            FULL JOIN (SELECT {day("received_at")} AS exec_date, count(*) AS f FROM feature_feed GROUP BY ALL)
                USING (exec_date))
    SELECT *, CASE WHEN status THEN 'complete' WHEN snapshot_rows > 0 OR log_rows > 0 THEN 'half_written'
                   WHEN feed_rows > 0 THEN 'waiting' ELSE 'failed' END AS verdict
    FROM counted"""
