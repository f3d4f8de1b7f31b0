"""Shared DuckDB SQL fragments, written for clarity rather than performance."""

from tagloom.feed_layout import FLAG_COLUMNS, SCORE_COLUMNS, TAG_NAMES


def strip_sql(text: str) -> str:
    """Build SQL that strips leading and trailing Unicode whitespace."""
    return rf"regexp_replace({text}, '^[\p{{Z}}\t-\r\x{{85}}]+|[\p{{Z}}\t-\r\x{{85}}]+$', '', 'g')"


def tag_set(tags: str) -> str:
    """Build SQL that trims a list's entries, drops blanks, deduplicates and sorts in ascending order."""
    trimmed = (
        f"list_transform(coalesce({tags}, []), lambda entry: {strip_sql('entry')})"
    )
    return (
        f"list_sort(list_distinct(list_filter({trimmed}, lambda entry: entry != '')))"
    )


def array_join_sql(values: str, separator: str = "','") -> str:
    """Build SQL that joins a list's non-null entries into a string, or returns '' if there are none."""
    return f"coalesce(list_aggregate({values}, 'string_agg', {separator}), '')"


def to_utc(timestamp: str) -> str:
    """Build SQL that converts a timestamp to UTC."""
    return f"make_timestamp(epoch_us({timestamp}))"


def minute(timestamp: str) -> str:
    """Build SQL that formats a timestamp as `yyyyMMddHHmm` in the business time zone (Taipei, UTC+8 all year)."""
    return f"strftime({to_utc(timestamp)} + INTERVAL 8 HOUR, '%Y%m%d%H%M')"


def day(timestamp: str) -> str:
    """Build SQL that formats a timestamp as its business day (`yyyyMMdd`)."""
    return f"left({minute(timestamp)}, 8)"


def unpivot_sql(
    table: str,
    id_columns: str,
    value_columns: tuple[str, ...],
    value_template: str = "{}",
) -> str:
    """Build SQL that unpivots `value_columns` into `name` and `value` rows, keeping `id_columns` and null values."""
    names = ", ".join(f"'{column}'" for column in value_columns)
    values = ", ".join(value_template.format(column) for column in value_columns)
    return f"SELECT {id_columns}, unnest([{names}]) AS name, unnest([{values}]) AS value FROM {table}"


def hits(feed: str) -> str:
    """Build the `scores`, `long_scores` and `hits` CTEs for a feed."""
    flags = ", ".join(
        f"IF(lower({flag}) = 'true', 1000, 0)::BIGINT AS {flag.upper()}"
        for flag in FLAG_COLUMNS
    )
    return f"""
    scores AS (
        SELECT received_at, identifier_id AS cust_uuid, {flags},
            IF(lower(p_cubecard) = 'true', 0, 1000)::BIGINT AS P_CUBECARD_NA,
            IF(lower(p_worldcard) = 'true', 0, 1000)::BIGINT AS P_WORLDCARD_NA,
            IF(i_youth = 'UNDER25', 1000, 0)::BIGINT AS I_YOUTH,
            IF(i_vip IN ('H', 'V', 'S'), 1000, 0)::BIGINT AS I_VIP,
            IF(p_xyzcouponltd IS NULL, 0, 1000)::BIGINT AS P_XYZCouponLTD,
            {", ".join(f"{column} AS {column.upper()}" for column in SCORE_COLUMNS)}
        FROM {feed}),
    long_scores AS (
        SELECT received_at, cust_uuid, name AS tag_name, value AS score
        FROM ({unpivot_sql("scores", "received_at, cust_uuid", TAG_NAMES)})),
    hits AS (
        SELECT long_scores.*, threshold FROM long_scores JOIN tag_rules USING (tag_name)
        WHERE enabled AND score >= threshold)"""


def build_assignment_ctes(
    name: str, customers: str, groups: str = "marketing_groups"
) -> str:
    """Build the CTEs `<name>_pairs` (customer rows cross-joined with groups) and `<name>` (each row's best match)."""
    return f"""
    {name}_pairs AS (
        SELECT *, len(list_intersect(held, listed)) AS tag_overlap
        FROM (SELECT *, {tag_set("tags")} AS held, row_number() OVER () AS customer_no FROM {customers}),
             (SELECT group_uuid, tags AS stored_tags, {tag_set("tags")} AS listed FROM {groups})),
    {name} AS (
        SELECT * REPLACE (IF(tag_overlap > 0, group_uuid, '') AS group_uuid,
                          IF(tag_overlap > 0, stored_tags, []) AS stored_tags,
                          IF(tag_overlap > 0, listed, []) AS listed)
        FROM (SELECT * FROM {name}_pairs
              QUALIFY row_number() OVER (PARTITION BY customer_no ORDER BY tag_overlap DESC, group_uuid) = 1))"""


def segmented(feed: str) -> str:
    """Build the CTEs `hits` and `segmented` (each tagged customer's tags and assigned group per delivery)."""
    return f"""{hits(feed)},
    tagged AS (SELECT received_at, cust_uuid, list_sort(list(DISTINCT tag_name)) AS tags FROM hits GROUP BY ALL),
    {build_assignment_ctes("segmented", "tagged")}"""


IS_FINAL_DELIVERY = f"received_at IN (SELECT max(received_at) FROM feature_feed GROUP BY {day('received_at')})"

LATEST_CTE = """
    latest AS (SELECT * FROM customer_tags WHERE exec_date = (SELECT max(exec_date) FROM run_status WHERE status))"""

LATEST_MATCHED_CTE = f"{LATEST_CTE}, {build_assignment_ctes('matched', 'latest')}"

COMPLETED_CTE = """
    completed AS (
        SELECT *, dense_rank() OVER (ORDER BY exec_date) AS day_no FROM customer_tags
        WHERE exec_date IN (SELECT exec_date FROM run_status WHERE status))"""
