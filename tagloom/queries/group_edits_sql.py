"""DuckDB reference SQL for `queries.group_edits`. Merges are replayed one upload at a time."""

from tagloom.queries.common_sql import day, array_join_sql, minute, to_utc

EDITABLE_COLUMNS = ["tags", "compliance", "prompt", "description", "marketing_copy"]
CELLS_AS_COLUMNS = ", ".join(
    f"cells[{position}] AS {column}"
    for position, column in enumerate(EDITABLE_COLUMNS, 1)
)

_UPLOAD_COLUMNS = f"object_name, {to_utc('received_at')} AS received_at"
_UNBRACKETED_TAGS = r"regexp_replace(tags, '[\[\]'']', '', 'g')"
_TEXT_COLUMNS = ", ".join(EDITABLE_COLUMNS[1:])

_SHEETS_CTE = f"""
    stored AS (SELECT group_uuid, [{array_join_sql("tags")}, {_TEXT_COLUMNS}] AS cells FROM marketing_groups),
    sheets AS (
        SELECT object_name, received_at, line_no, group_uuid, [coalesce({_UNBRACKETED_TAGS}, ''), {_TEXT_COLUMNS}] AS proposed,
            count(group_uuid) OVER upload = count(DISTINCT group_uuid) OVER upload AS accepted
        FROM group_uploads WINDOW upload AS (PARTITION BY object_name, received_at))"""

_CHANGED_INDICES = "list_filter(range(1, 6), lambda n: cells[n] != proposed[n])"


def build_replay_ctes(update_indices_expr: str = _CHANGED_INDICES) -> str:
    """Build the CTEs that replay group edits. Requires WITH RECURSIVE.

    `states` holds each group's cells after each accepted edit, and `merged` holds its final state.
    """
    return f"""{_SHEETS_CTE},
    edits AS (
        SELECT *, row_number() OVER (PARTITION BY group_uuid ORDER BY received_at, object_name) AS step
        FROM sheets WHERE accepted),
    states AS (
        SELECT group_uuid, 0::BIGINT AS step, NULL::VARCHAR AS object_name, NULL::TIMESTAMPTZ AS received_at,
            cells AS previous, cells
        FROM stored
        UNION ALL
        SELECT e.group_uuid, e.step, e.object_name, e.received_at, cells,
            list_transform(range(1, 6), lambda i: IF(list_contains({update_indices_expr}, i), proposed[i], cells[i]))
        FROM states s JOIN edits e ON e.group_uuid = s.group_uuid AND e.step = s.step + 1),
    merged AS (
        SELECT group_uuid, {CELLS_AS_COLUMNS}, received_at FROM states
        QUALIFY step = max(step) OVER (PARTITION BY group_uuid)),
    changes AS (SELECT * FROM states, range(1, 6) places(n) WHERE previous[n] != cells[n])"""


CREATIONS_CTE = """
    creations AS (
        SELECT DISTINCT entry_id, proto_payload.resource_name[41:] AS object_name,
            proto_payload.authentication_info.principal_email AS executor, logged_at
        FROM upload_events
        WHERE log_name = 'projects/demo/logs/data_access' AND resource.type = 'gcs_bucket'
            AND resource.labels.bucket_name = 'group-sheets' AND proto_payload.method_name = 'storage.objects.create'
            AND starts_with(proto_payload.resource_name, 'projects/_/buckets/group-sheets/objects/'))"""


def build_authors_cte(recency_condition: str = "true") -> str:
    """Build the `authors` CTE.

    Each upload is joined to its object's latest creation event that has an author and meets `recency_condition`.
    """
    return f"""{CREATIONS_CTE},
    authors AS (
        SELECT u.object_name, received_at, coalesce(c.executor, 'Unknown user') AS executor, logged_at
        FROM (SELECT DISTINCT object_name, received_at FROM group_uploads) u LEFT JOIN creations c
            ON c.object_name = u.object_name AND c.executor != '' AND logged_at <= received_at AND {recency_condition}
        QUALIFY row_number() OVER (PARTITION BY u.object_name, received_at ORDER BY logged_at DESC, c.executor) = 1)"""


TAG_ENTRIES = f"""
    SELECT {_UPLOAD_COLUMNS}, line_no, group_uuid, generate_subscripts(entries, 1) AS entry_no, unnest(entries) AS tag
    FROM (SELECT *, string_split({_UNBRACKETED_TAGS}, ',') AS entries FROM group_uploads)"""

SHEET_CREATIONS = f"""
    WITH {CREATIONS_CTE}
    SELECT * REPLACE ({to_utc("logged_at")} AS logged_at), {day("logged_at")} AS exec_date,
        {minute("logged_at")} AS create_datetime
    FROM creations"""

UPLOAD_AUTHORS = f"WITH {build_authors_cte()} SELECT {_UPLOAD_COLUMNS}, executor, {to_utc('logged_at')} AS logged_at FROM authors"

PROPOSED_ROWS = f"""
    WITH {_SHEETS_CTE}
    SELECT {_UPLOAD_COLUMNS}, line_no, group_uuid, {array_join_sql(f"list_select({EDITABLE_COLUMNS}, {_CHANGED_INDICES})")} AS changed_columns
    FROM sheets JOIN stored USING (group_uuid) WHERE len({_CHANGED_INDICES}) > 0"""

PROPOSED_CELLS = f"""
    WITH {_SHEETS_CTE}
    SELECT {_UPLOAD_COLUMNS}, line_no, group_uuid,
        {EDITABLE_COLUMNS}[n] AS column_name, cells[n] AS previous_value, proposed[n] AS new_value
    FROM sheets JOIN stored USING (group_uuid), range(1, 6) places(n) WHERE cells[n] != proposed[n]"""

MERGED_CATALOGUE = (
    f"WITH RECURSIVE {build_replay_ctes()} SELECT * EXCLUDE (received_at) FROM merged"
)

FIRST_CHANGE_CATALOGUE = f"WITH RECURSIVE {build_replay_ctes(f'{_CHANGED_INDICES}[:1]')} SELECT * EXCLUDE (received_at) FROM merged"

GROUP_AUDIT_TRAIL = f"""
    WITH RECURSIVE {build_replay_ctes()}, {build_authors_cte()}
    SELECT {_UPLOAD_COLUMNS}, {minute("changes.received_at")} AS create_datetime, executor, group_uuid,
        {EDITABLE_COLUMNS}[n] AS column_name, previous[n] AS previous_value, cells[n] AS new_value
    FROM changes JOIN authors USING (object_name, received_at)"""

UPLOAD_REPORTS = f"""
    WITH RECURSIVE {build_replay_ctes()},
    sizes AS (
        SELECT object_name, received_at, accepted, count(*) AS row_count, count(*) - count(cells) AS ignored_rows
        FROM sheets LEFT JOIN stored USING (group_uuid) GROUP BY ALL)
    SELECT {_UPLOAD_COLUMNS}, accepted, row_count, ignored_rows, count(group_uuid) AS changed_cells,
        count(DISTINCT group_uuid) AS changed_groups
    FROM sizes LEFT JOIN changes USING (object_name, received_at) GROUP BY ALL"""

GROUP_VERSIONS = f"""
    WITH RECURSIVE {build_replay_ctes()}
    SELECT group_uuid, row_number() OVER versions AS version_no, {to_utc("received_at")} AS valid_from,
        lead({to_utc("received_at")}) OVER versions AS valid_to, {CELLS_AS_COLUMNS}
    FROM states WHERE step = 0 OR cells IS DISTINCT FROM previous
    WINDOW versions AS (PARTITION BY group_uuid ORDER BY step)"""

REVERTED_CHANGES = f"""
    SELECT *, lag(received_at) OVER cell AS undone_from, lag(executor) OVER cell AS undone_executor
    FROM ({GROUP_AUDIT_TRAIL})
    WINDOW cell AS (PARTITION BY group_uuid, column_name ORDER BY received_at, object_name)
    QUALIFY new_value = lag(previous_value) OVER cell"""
