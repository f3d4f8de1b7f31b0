"""Parse responses from an external model service and join them to their requests.

Responses are aggregated per request before joining, so a heavily retried request does not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.functions.business_time import (
    MICROS_PER_SECOND,
    MINUTE,
    business_day,
    add_micros,
)
from tagloom.functions.strict_json import (
    all_strings,
    is_text,
    join_strings,
    with_parsed_json,
)
from tagloom.functions.text import strip
from tagloom.scaling.skew import salted_join

RESPONSE_DEADLINE = 15 * MINUTE

_RESPONSE_SCHEMA = (
    "struct<candidates: array<struct<content: struct<parts: array<struct<text: variant>>>, finish_reason: variant>>, "
    "usage: struct<prompt_tokens: bigint, output_tokens: bigint>>"
)


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse responses into one row per `response_id`, with `outcome`, `copy_text`, `finish_reason` and token counts.

    Outcomes, in order of precedence: 'error' for a failed call, 'unreadable' for a missing or malformed JSON response,
    'empty' if the first candidate's text is missing or blank, otherwise 'ok'. Only 'ok' rows have a `copy_text`.
    """
    candidate = F.get("body.candidates", 0)
    texts = candidate.content.parts.text
    is_valid = (
        F.expr("error_text IS NULL AND body IS NOT NULL")
        & all_strings(texts)
        & is_text(candidate.finish_reason)
    )
    answer = F.struct(
        strip(join_strings(texts, "")).alias("text"),
        candidate.finish_reason.cast("string").alias("finish_reason"),
        "body.usage.prompt_tokens",
        "body.usage.output_tokens",
    )
    parsed = with_parsed_json(responses, "body", "response", _RESPONSE_SCHEMA)
    outcomes = parsed.withColumn("answer", F.when(is_valid, answer)).selectExpr(
        "response_id",
        "request_id",
        "finished_at",
        """CASE WHEN error_text IS NOT NULL THEN 'error' WHEN answer IS NULL THEN 'unreadable'
                WHEN answer.text = '' THEN 'empty' ELSE 'ok' END AS outcome""",
        "nullif(answer.text, '') AS copy_text",
        "answer.finish_reason",
        "answer.prompt_tokens",
        "answer.output_tokens",
    )
    # Deduplicate after parsing so that only the required columns are shuffled, not the raw JSON.
    return outcomes.dropDuplicates(["response_id"])


def get_latest_copy(requests: DataFrame, parsed_responses: DataFrame) -> DataFrame:
    """Return the `marketing_copy` and `response_id` of the latest usable response (by `finished_at`) per `group_uuid`."""
    usable = parsed_responses.filter("outcome = 'ok'")
    per_request = usable.groupBy("request_id").agg(
        F.expr("max(struct(finished_at, response_id, copy_text)) AS newest")
    )
    unique_requests = requests.select("request_id", "group_uuid").dropna().distinct()
    per_group = (
        per_request.join(unique_requests, "request_id")
        .groupBy("group_uuid")
        .agg(F.max("newest").alias("newest"))
    )
    return per_group.selectExpr(
        "group_uuid", "newest.copy_text AS marketing_copy", "newest.response_id"
    )


def get_usable_copy(requests: DataFrame, parsed_responses: DataFrame) -> DataFrame:
    """Return `response_id`, `request_id`, `copy_text` and `group_uuid` for every usable response to a known request."""
    usable = parsed_responses.filter("outcome = 'ok'").select(
        "response_id", "request_id", "copy_text"
    )
    return salted_join(
        usable, requests.select("request_id", "group_uuid").distinct(), ["request_id"]
    )


def find_stale_copy(
    requests: DataFrame,
    parsed_responses: DataFrame,
    changes: DataFrame,
    columns: Sequence[str],
) -> DataFrame:
    """Return the groups with no successful request created since any of `columns` last changed.

    The result has the sorted `changed_columns`, their `last_changed_at`, and `copy_requested_at`, the creation time of
    the latest request with a usable response, if any.
    """
    successful_ids = (
        parsed_responses.filter("outcome = 'ok'").select("request_id").distinct()
    )
    successful = (
        requests.select("request_id", "group_uuid", "created_at")
        .distinct()
        .join(successful_ids, "request_id")
    )
    latest_requests = successful.groupBy("group_uuid").agg(
        F.max("created_at").alias("copy_requested_at")
    )
    return (
        changes.filter(F.col("column_name").isin(list(columns)))
        .groupBy("group_uuid", "column_name")
        .agg(F.max("received_at").alias("changed_at"))
        .join(latest_requests, "group_uuid", "left")
        .filter("copy_requested_at IS NULL OR changed_at > copy_requested_at")
        .groupBy("group_uuid", "copy_requested_at")
        .agg(
            F.max("changed_at").alias("last_changed_at"),
            F.sort_array(F.collect_list("column_name")).alias("changed_columns"),
        )
    )


def find_unanswered_requests(
    requests: DataFrame, parsed_responses: DataFrame
) -> DataFrame:
    """Return deduplicated requests with no usable response, adding `attempts`, `last_outcome` and `last_attempt_at`."""
    attempt_stats = parsed_responses.groupBy("request_id").agg(
        F.count("*").alias("attempts"),
        F.expr("bool_or(outcome = 'ok') AS answered"),
        F.expr("max(struct(finished_at, response_id, outcome)) AS last"),
    )
    unique_requests = requests.select(
        "request_id", "group_uuid", "request"
    ).dropDuplicates(["request_id"])
    return (
        unique_requests.join(attempt_stats, "request_id", "left")
        .filter("answered IS NOT TRUE")
        .selectExpr(
            *unique_requests.columns,
            "coalesce(attempts, 0) AS attempts",
            "coalesce(last.outcome, 'unanswered') AS last_outcome",
            "last.finished_at AS last_attempt_at",
        )
    )


def aggregate_daily_usage(
    requests: DataFrame, parsed_responses: DataFrame
) -> DataFrame:
    """Aggregate attempts, tokens, and the count and mean latency of usable responses per business day and group."""
    per_request = parsed_responses.groupBy(
        "request_id", business_day("finished_at").alias("exec_date")
    ).agg(
        F.count("*").alias("attempts"),
        F.expr("count_if(outcome = 'ok') AS usable"),
        F.sum("prompt_tokens").alias("prompt_tokens"),
        F.sum("output_tokens").alias("output_tokens"),
        F.expr(
            "sum(IF(outcome = 'ok', CAST(unix_micros(finished_at) AS decimal(24)), 0)) AS finished"
        ),
    )
    unique_requests = requests.select(
        "request_id", "group_uuid", "created_at"
    ).distinct()
    total_latency_sql = (
        "sum(finished - usable * CAST(unix_micros(created_at) AS decimal(18)))"
    )
    return (
        per_request.join(unique_requests, "request_id")
        .groupBy("exec_date", "group_uuid")
        .agg(
            F.sum("attempts").alias("attempts"),
            F.sum("usable").alias("usable"),
            F.expr("coalesce(sum(prompt_tokens), 0) AS prompt_tokens"),
            F.expr("coalesce(sum(output_tokens), 0) AS output_tokens"),
            F.expr(
                f"try_divide(CAST({total_latency_sql} AS double), sum(usable)) / {MICROS_PER_SECOND} AS mean_wait_seconds"
            ),
        )
    )


def request_deadlines(
    requests: DataFrame, responses: DataFrame, deadline_micros: int = RESPONSE_DEADLINE
) -> DataFrame:
    """Return each request's first response time within `deadline_micros` of its creation, or flag it as `missed`."""
    unique_requests = requests.select("request_id", "created_at").distinct()
    on_time = (
        salted_join(
            responses.select("request_id", "finished_at"),
            unique_requests,
            ["request_id"],
        )
        .filter(
            F.col("finished_at").between(
                F.col("created_at"), add_micros("created_at", deadline_micros)
            )
        )
        .unionByName(unique_requests, allowMissingColumns=True)
    )
    first_responses = on_time.groupBy("request_id", "created_at").agg(
        F.min("finished_at").alias("answered_at")
    )
    return first_responses.withColumn("missed", F.col("answered_at").isNull())
