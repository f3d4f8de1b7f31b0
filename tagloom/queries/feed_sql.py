"""DuckDB reference SQL for `queries.feed`."""

from tagloom.feed_layout import FEED_COLUMNS, FLAG_COLUMNS, SCORE_COLUMNS
from tagloom.queries.common_sql import IS_FINAL_DELIVERY, day, hits, to_utc

_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'
_RECEIVED_AT_UTC = f"{to_utc('received_at')} AS received_at"
_TYPED_FIELDS = ", ".join(
    f"try_cast(fields[{position}] AS {'BIGINT' if column in SCORE_COLUMNS else 'VARCHAR'}) AS {column}"
    for position, column in enumerate(FEED_COLUMNS, 1)
)

VALIDATED_LINES_CTE = f"""
    split AS (
        SELECT *, list_transform(
            regexp_extract_all(line_text || ',', '({_CSV_FIELD_PATTERN}),', 1),
            lambda field: nullif(IF(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')) AS fields
        FROM feed_lines WHERE line_no != 1 AND line_text != ''),
    measured AS (
        SELECT *, 15 + list_position(list_transform(fields[16:43], lambda field: field IS NOT NULL AND NOT
            (regexp_full_match(field, '[+-]?[0-9]+') AND try_cast(field AS BIGINT) IS NOT NULL)), true) AS bad_place
        FROM split),
    checked AS (
        SELECT *, CASE WHEN NOT regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*') THEN 'bad_quotes'
                       WHEN len(fields) != 74 THEN 'field_count' WHEN bad_place > 15 THEN 'bad_integer' END AS reason
        FROM measured),
    records AS (SELECT file_name, received_at, line_no, {_TYPED_FIELDS} FROM checked WHERE reason IS NULL)"""

FEED_RECORDS = (
    f"WITH {VALIDATED_LINES_CTE} SELECT * REPLACE ({_RECEIVED_AT_UTC}) FROM records"
)

MALFORMED_LINES = f"""
    WITH {VALIDATED_LINES_CTE}
    SELECT file_name, {_RECEIVED_AT_UTC}, line_no, line_text, reason,
        IF(reason = 'bad_integer', {list(FEED_COLUMNS)}[bad_place], NULL) AS bad_column
    FROM checked WHERE reason IS NOT NULL"""

FLAG_SCORES = f"""
    WITH {hits("feature_feed")}
    SELECT {_RECEIVED_AT_UTC}, cust_uuid AS identifier_id, {", ".join(f"{flag} AS {flag}" for flag in FLAG_COLUMNS)}
    FROM scores"""

NEGATED_FLAG_SCORES = f"""
    SELECT {_RECEIVED_AT_UTC}, identifier_id, p_cubecard, p_worldcard,
        IF(lower(p_cubecard) = 'true', 0, 1000)::BIGINT AS p_cubecard_na,
        IF(lower(p_worldcard) = 'true', 0, 1000)::BIGINT AS p_worldcard_na
    FROM feature_feed"""

CATEGORY_SCORES = f"""
    WITH {hits("feature_feed")}
    SELECT {_RECEIVED_AT_UTC}, cust_uuid AS identifier_id, I_YOUTH AS i_youth, I_VIP AS i_vip FROM scores"""

PRESENCE_SCORES = f"""
    WITH {hits("feature_feed")}
    SELECT {_RECEIVED_AT_UTC}, cust_uuid AS identifier_id, P_XYZCouponLTD AS p_xyzcouponltd FROM scores"""

FEATURE_SCORES = (
    f"WITH {hits('feature_feed')} SELECT * REPLACE ({_RECEIVED_AT_UTC}) FROM scores"
)

LONG_SCORES = f"WITH {hits('feature_feed')} SELECT * REPLACE ({_RECEIVED_AT_UTC}) FROM long_scores WHERE score IS NOT NULL"

THRESHOLD_HITS = (
    f"WITH {hits('feature_feed')} SELECT * REPLACE ({_RECEIVED_AT_UTC}) FROM hits"
)

DAILY_TAGS = f"""
    WITH {hits("feature_feed")},
    counted AS (SELECT received_at, cust_uuid, tag_name, count(*) AS n FROM hits WHERE {IS_FINAL_DELIVERY} GROUP BY ALL)
    SELECT {day("received_at")} AS exec_date, cust_uuid, string_agg(tag_name, ',' ORDER BY tag_name) AS tags,
        string_agg(n::VARCHAR, ',' ORDER BY tag_name) AS tag_counts
    FROM counted GROUP BY ALL"""
