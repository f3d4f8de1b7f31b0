"""DuckDB reference SQL for `queries.copywriting`, using the stub models."""

from tagloom.queries.common_sql import (
    COMPLETED_CTE,
    LATEST_CTE,
    LATEST_MATCHED_CTE,
    day,
    array_join_sql,
    strip_sql,
    tag_set,
    to_utc,
)
from tagloom.queries.group_edits_sql import build_replay_ctes


def _prompt_sql(tags_expr: str) -> str:
    return f"""concat('Write text from the following information:', chr(10), 'Tags: ', {array_join_sql(f"{tags_expr}[:10]")},
        chr(10), 'Compliance: ', compliance, chr(10), 'Topic: ', prompt)"""


def _has_json_types(json_expr: str, type_patterns: dict[str, str]) -> str:
    """Build a predicate checking that all values at each JSON path are null or match its type pattern."""
    type_exprs = {path: f"json_type({json_expr}, '{path}')" for path in type_patterns}
    type_lists = {
        path: expr if "*" in path else f"[{expr}]" for path, expr in type_exprs.items()
    }
    return " AND ".join(
        f"len(list_filter({type_lists[path]}, lambda kind: NOT regexp_full_match(kind, 'NULL|{pattern}'))) = 0"
        for path, pattern in type_patterns.items()
    )


def _content_json_types(path: str) -> dict[str, str]:
    return {
        path: "OBJECT",
        f"{path}.parts": "ARRAY",
        f"{path}.parts[*]": "OBJECT",
        f"{path}.parts[*].text": "VARCHAR",
    }


_REQUEST_TYPES = {
    "$.contents": "ARRAY",
    **_content_json_types("$.contents[*]"),
    **_content_json_types("$.system_instruction"),
}
_RESPONSE_TYPES = {
    "$.candidates": "ARRAY",
    "$.candidates[*]": "OBJECT",
    **_content_json_types("$.candidates[0].content"),
    "$.candidates[0].finish_reason": "VARCHAR",
    "$.usage": "OBJECT",
    "$.usage.prompt_tokens": "U?BIGINT",
    "$.usage.output_tokens": "U?BIGINT",
}

_REFRESHED_CTE = f"""
    refreshed AS (
        SELECT group_uuid, marketing_copy AS stored_copy, length(prompt_text) > 2000 AS failed,
            IF(failed, marketing_copy, md5(prompt_text)) AS new_copy
        FROM (SELECT *, {_prompt_sql("tags")} AS prompt_text FROM marketing_groups))"""

_RESPONSE_TEXT = strip_sql(
    array_join_sql("body ->> '$.candidates[0].content.parts[*].text'", "''")
)
_PARSED_CTE = f"""
    documents AS (SELECT DISTINCT *, IF(json_valid(response), response, NULL) AS document FROM model_responses),
    bodies AS (
        SELECT *, IF(error_text IS NULL AND json_type(document) = 'OBJECT'
                     AND {_has_json_types("document", _RESPONSE_TYPES)},
                     document, NULL) AS body
        FROM documents),
    parsed AS (
        SELECT response_id, request_id, finished_at, nullif({_RESPONSE_TEXT}, '') AS copy_text,
            CASE WHEN error_text IS NOT NULL THEN 'error' WHEN body IS NULL THEN 'unreadable'
                 WHEN copy_text IS NULL THEN 'empty' ELSE 'ok' END AS outcome,
            body ->> '$.candidates[0].finish_reason' AS finish_reason,
            (body ->> '$.usage.prompt_tokens')::BIGINT AS prompt_tokens,
            (body ->> '$.usage.output_tokens')::BIGINT AS output_tokens
        FROM bodies),
    asked AS (SELECT DISTINCT * FROM model_requests)"""

GROUP_PROMPTS = f"""
    SELECT group_uuid, {array_join_sql("tags[:10]")} AS tags, {_prompt_sql("marketing_groups.tags")} AS prompt_text
    FROM marketing_groups"""

REFRESHED_COPY = f"WITH {_REFRESHED_CTE} SELECT group_uuid, new_copy AS marketing_copy, failed FROM refreshed"

SELECTIVELY_REFRESHED_COPY = f"""
    WITH {_REFRESHED_CTE},
    ids AS (
        SELECT group_uuid FROM group_uploads
        WHERE group_uuid IS NOT NULL AND received_at = (SELECT max(received_at) FROM group_uploads))
    SELECT group_uuid, IF(listed, new_copy, stored_copy) AS marketing_copy,
        CASE WHEN NOT listed THEN 'not_listed' WHEN failed THEN 'failed' ELSE 'generated' END AS outcome
    FROM (SELECT *, group_uuid IN (FROM ids) OR NOT EXISTS (FROM ids) AS listed FROM refreshed)"""

CUSTOMERS_WITH_FRESH_COPY = f"""
    WITH {LATEST_MATCHED_CTE}, {_REFRESHED_CTE}
    SELECT exec_date, cust_uuid, group_uuid, new_copy AS marketing_copy
    FROM matched LEFT JOIN refreshed USING (group_uuid)"""

PERSONALIZED_COPY = f"""
    WITH {LATEST_MATCHED_CTE},
    briefed AS (
        SELECT cust_uuid, group_uuid, marketing_copy,
            {_prompt_sql("list_sort(list_intersect(held, listed))")} AS prompt_text
        FROM matched JOIN marketing_groups USING (group_uuid) WHERE cust_uuid IS NOT NULL)
    SELECT cust_uuid, group_uuid, IF(length(prompt_text) > 2000, marketing_copy, md5(prompt_text)) AS marketing_copy,
        length(prompt_text) > 2000 AS failed
    FROM briefed"""

CUSTOMER_REQUESTS = f"""
    WITH {LATEST_CTE}
    SELECT cust_uuid,
        'Use these tags: ' || {array_join_sql("held[:10]")} || '. Write online banking copy of 16 characters.' AS user_text,
        to_json({{contents: [{{parts: [{{text: user_text}}], role: 'user'}}],
                 system_instruction: {{parts: [{{text: 'You are a bank marketer'}}]}}}})::VARCHAR AS request
    FROM (SELECT cust_uuid, {tag_set("tags")} AS held FROM latest) WHERE cust_uuid IS NOT NULL AND len(held) > 0"""

TWO_MODEL_RESPONSES = f"""
    WITH {COMPLETED_CTE},
    prompts AS (
        SELECT exec_date, cust_uuid,
            'Use these tags: ' || {array_join_sql("held[:10]")} || '. Write online banking copy of 16 characters.' AS prompt,
            'You are a bank marketer' || chr(10) || prompt AS asked
        FROM (SELECT *, {tag_set("tags")} AS held FROM completed) WHERE cust_uuid IS NOT NULL AND len(held) > 0)
    SELECT model_name, exec_date, cust_uuid, IF(length(prompt) > 2000, 'failed', 'ok') AS outcome,
        IF(outcome = 'ok', IF(model_name = 'first', md5(asked), sha256(asked)), NULL) AS response
    FROM prompts, (VALUES ('first'), ('second')) models(model_name)"""

BATCH_RESPONSES = f"""
    WITH documents AS (
        SELECT DISTINCT request_id, IF(json_valid(request), request, NULL) AS document FROM model_requests),
    prompts AS (
        SELECT request_id, {array_join_sql("document ->> '$.contents[*].parts[*].text'", "chr(10)")} AS prompt,
            {array_join_sql("document ->> '$.system_instruction.parts[*].text'", "chr(10)")} AS system_text,
            {_has_json_types("document", _REQUEST_TYPES)} AS well_typed
        FROM documents)
    SELECT request_id,
        CASE WHEN prompt = '' OR NOT well_typed THEN 'invalid' WHEN length(prompt) > 2000 THEN 'failed' ELSE 'ok' END
        AS outcome,
        IF(outcome = 'ok', md5(system_text || chr(10) || prompt), NULL) AS response
    FROM prompts"""

PARSED_RESPONSES = f"""
    WITH {_PARSED_CTE}
    SELECT response_id, request_id, outcome, copy_text, finish_reason, prompt_tokens, output_tokens FROM parsed"""

NEWEST_COPY = f"""
    WITH {_PARSED_CTE},
    chosen AS (
        SELECT group_uuid, response_id, copy_text FROM parsed JOIN asked USING (request_id) WHERE outcome = 'ok'
        QUALIFY row_number() OVER (PARTITION BY group_uuid ORDER BY finished_at DESC, response_id DESC) = 1)
    SELECT group_uuid, coalesce(copy_text, marketing_copy) AS marketing_copy, response_id
    FROM marketing_groups LEFT JOIN chosen USING (group_uuid)"""

UNANSWERED_REQUESTS = f"""
    WITH {_PARSED_CTE}
    SELECT request_id, group_uuid, request, count(response_id) AS attempts,
        coalesce(last(outcome ORDER BY finished_at, response_id), 'unanswered') AS last_outcome,
        {to_utc("max(finished_at)")} AS last_attempt_at
    FROM asked LEFT JOIN parsed USING (request_id)
    GROUP BY request_id, group_uuid, request HAVING count(*) FILTER (outcome = 'ok') = 0"""

STALE_COPY = f"""
    WITH RECURSIVE {build_replay_ctes()}, {_PARSED_CTE},
    written AS (
        SELECT group_uuid, max(created_at) AS asked_at FROM asked JOIN parsed USING (request_id)
        WHERE outcome = 'ok' GROUP BY ALL)
    SELECT group_uuid, {to_utc("asked_at")} AS copy_requested_at, {to_utc("max(received_at)")} AS last_changed_at,
        string_agg(DISTINCT name, ',' ORDER BY name) AS changed_columns
    FROM (SELECT *, ['tags', 'compliance', 'prompt'][n] AS name FROM changes) LEFT JOIN written USING (group_uuid)
    WHERE name IS NOT NULL AND (asked_at IS NULL OR received_at > asked_at) GROUP BY group_uuid, asked_at"""

DAILY_USAGE = f"""
    WITH {_PARSED_CTE}
    SELECT {day("finished_at")} AS exec_date, group_uuid, count(*) AS attempts,
        count(*) FILTER (outcome = 'ok') AS usable,
        coalesce(sum(prompt_tokens), 0)::BIGINT AS prompt_tokens,
        coalesce(sum(output_tokens), 0)::BIGINT AS output_tokens,
        (sum(epoch_us(finished_at) - epoch_us(created_at)) FILTER (outcome = 'ok'))::DOUBLE / usable / 1e6
        AS mean_wait_seconds
    FROM parsed JOIN asked USING (request_id) GROUP BY exec_date, group_uuid"""
