"""Explicit schemas for the input and stored tables. Schemas are never inferred from files."""

from tagloom.feed_layout import FEED_COLUMNS, FieldKind

FEED_FILE = ", ".join(
    f"{name} {'bigint' if kind is FieldKind.SCORE else 'string'}"
    for name, kind in FEED_COLUMNS.items()
)
FEATURE_FEED = f"{FEED_FILE}, received_at timestamp"
FEED_LINES = "file_name string, received_at timestamp, line_no bigint, line_text string"
TAG_RULES = "tag_name string, threshold bigint, enabled boolean"
RUN_STATUS = "exec_date string, status boolean"
CUSTOMER_TAGS = "cust_uuid string, tags array<string>, exec_date string"
ASSIGNMENTS = (
    "exec_date string, cust_uuid string, group_uuid string, tag_overlap bigint"
)
CURRENT_TAGS = (
    "cust_uuid string, first_date string, last_date string, tags array<string>"
)
ASSIGNMENT_LOG = "create_datetime string, cust_uuid string, cust_tags array<string>, group_uuid string, group_tags array<string>"

_GROUP_TEXTS = (
    "compliance string, prompt string, description string, marketing_copy string"
)
MARKETING_GROUPS = f"group_uuid string, tags array<string>, {_GROUP_TEXTS}"
GROUP_SHEET = f"group_uuid string, tags string, {_GROUP_TEXTS}"
GROUP_UPLOADS = (
    f"object_name string, received_at timestamp, line_no bigint, {GROUP_SHEET}"
)
GROUP_CHANGE_LOG = (
    "object_name string, received_at timestamp, create_datetime string, executor string, group_uuid string, "
    "column_name string, previous_value string, new_value string"
)
UPLOAD_REPORTS = (
    "object_name string, received_at timestamp, accepted boolean, row_count bigint, ignored_rows bigint, "
    "changed_cells bigint, changed_groups bigint"
)
UPLOAD_EVENTS = (
    "entry_id bigint, logged_at timestamp, log_name string, "
    "resource struct<type: string, labels: struct<bucket_name: string>>, "
    "proto_payload struct<method_name: string, resource_name: string, "
    "authentication_info: struct<principal_email: string>>"
)

MODEL_REQUESTS = (
    "request_id bigint, created_at timestamp, group_uuid string, request string"
)
MODEL_RESPONSES = "response_id bigint, request_id bigint, finished_at timestamp, response string, error_text string"
MODEL_ANSWERS = "prompt_key binary, marketing_copy string, error string"
CUSTOMER_REQUESTS = "request_id string, cust_uuid string, user_text string, request string, exec_date string"
COMPLIANCE_CHECKS = "check_id bigint, compliance string, kind string, phrases array<string>, max_chars bigint"
COPY_DRAFTS = "draft_id bigint, group_uuid string, copy_text string"
