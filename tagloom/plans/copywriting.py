"""LLM inference jobs. Responses are persisted incrementally, so a restart does not pay for the same calls again."""

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.functions.tags import tag_set
from tagloom.functions.text import fingerprint
from tagloom.models.service import ModelService
from tagloom.operators.inference import apply_generated_copy, batch_infer, generate_copy
from tagloom.operators.matching import assign_groups, get_group_tag_sets
from tagloom.operators.prompts import (
    GROUP_TEMPLATE,
    customer_requests,
    render_prompts,
    select_groups,
)
from tagloom.operators.snapshots import list_completed_days, filter_by_days
from tagloom.plans.rematch import rematch_latest
from tagloom.scaling.scratch import checkpoint_df, new_scratch_dir
from tagloom.scaling.skew import salted_join
from tagloom.sources.store import Store
from tagloom.sources.table import Table

logger = logging.getLogger(__name__)

_CUSTOMER_RESPONSES = "customer_responses"


@dataclass(frozen=True)
class InferenceReport:
    """The response table, the number of requests `answered` in this run, and the model's cumulative outcome counts."""

    responses: Table
    answered: int
    outcomes: dict[str, int]


@dataclass(frozen=True)
class RequestTotals:
    """Counts of requests appended to the queue and answered during a run."""

    appended: int
    answered: int


def answer_prompts(
    store: Store, prompts: DataFrame, service: ModelService
) -> DataFrame:
    """Replace `prompt_text` with generated `marketing_copy` and a `failed` flag. Failed calls yield null copy.

    Prompts are deduplicated, and only those without a cached response are sent to the model. Errors are also persisted
    and are retried on the next run.
    """
    cache = store.model_answers
    cache_key = fingerprint(
        F.lit(service.name),
        F.lit(f"{service.edition} {service.settings}"),
        "prompt_text",
    )
    keyed_prompts = prompts.withColumn("prompt_key", cache_key)

    def read_cached_responses() -> DataFrame:
        return (
            cache.read().filter("error IS NULL").select("prompt_key", "marketing_copy")
        )

    distinct_prompts = keyed_prompts.select("prompt_key", "prompt_text").distinct()
    pending = distinct_prompts.join(read_cached_responses(), "prompt_key", "left_anti")
    _write_in_chunks(cache, pending, "prompt_key", generate_copy, service)
    with_copy = (
        keyed_prompts.drop("prompt_text")
        .join(read_cached_responses(), "prompt_key", "left")
        .drop("prompt_key")
    )
    return with_copy.withColumn("failed", F.col("marketing_copy").isNull())


def refresh_copy(
    store: Store,
    service: ModelService,
    group_ids: Sequence[str] | DataFrame = (),
    template: str = GROUP_TEMPLATE,
) -> DataFrame:
    """Regenerate and store copy for the listed groups, or all groups if none is listed. Failed calls keep the old copy.

    Returns the catalogue with each group's `outcome`: 'generated', 'failed' or 'not_listed'.
    """
    catalogue = store.marketing_groups
    groups = catalogue.read()
    prompts = render_prompts(select_groups(groups, group_ids), template).select(
        "group_uuid", "prompt_text"
    )
    refreshed = apply_generated_copy(groups, answer_prompts(store, prompts, service))
    catalogue.replace(refreshed.select(*groups.columns))
    outcome = F.expr(
        "CASE WHEN failed THEN 'failed' WHEN NOT failed THEN 'generated' ELSE 'not_listed' END"
    )
    return refreshed.select(*groups.columns, outcome.alias("outcome"))


def rematch_with_fresh_copy(
    store: Store, service: ModelService, run_time: datetime
) -> DataFrame:
    """Re-match the latest completed day, refresh all copy, and return each customer with their group's copy.

    The re-match is committed first, so it persists even if inference fails.
    """
    day = rematch_latest(store, run_time).exec_date
    refresh_copy(store, service)
    group_copy = store.marketing_groups.read().select("group_uuid", "marketing_copy")
    return (
        store.assignments.read([day])
        .join(group_copy, "group_uuid", "left")
        .withColumn(
            "marketing_copy", F.expr("IF(tag_overlap > 0, marketing_copy, NULL)")
        )
        .select("exec_date", "cust_uuid", "group_uuid", "marketing_copy")
    )


def personalize_copy(
    store: Store,
    customers: DataFrame,
    groups: DataFrame,
    service: ModelService,
    template: str = GROUP_TEMPLATE,
) -> DataFrame:
    """Generate copy for each matched customer with a non-null id, based on the tags shared with their group.

    Falls back to the group's stored copy on failure. Customers are deduplicated to distinct (group, shared tags) pairs
    before prompts are rendered.
    """
    matched = assign_groups(customers.filter("cust_uuid IS NOT NULL"), groups).filter(
        "tag_overlap > 0"
    )
    shared_tags = F.array_intersect("group_tags", tag_set("tags")).alias("tags")
    members = checkpoint_df(
        matched.join(get_group_tag_sets(groups), "group_uuid").select(
            "cust_uuid", "group_uuid", shared_tags
        )
    )

    prompt_inputs = (
        members.select("group_uuid", "tags")
        .distinct()
        .withColumn("shared", F.col("tags"))
    )
    prompts = render_prompts(
        prompt_inputs.join(groups.drop("tags"), "group_uuid"), template
    ).selectExpr(
        "group_uuid", "shared AS tags", "marketing_copy AS stored_copy", "prompt_text"
    )
    personalized_copy = answer_prompts(store, prompts, service).selectExpr(
        "group_uuid",
        "tags",
        "coalesce(marketing_copy, stored_copy) AS marketing_copy",
        "failed",
    )
    return salted_join(members, personalized_copy, ["group_uuid", "tags"]).drop("tags")


def queue_customer_requests(store: Store, snapshots: DataFrame, day: str) -> int:
    """Queue a JSON request in the store's `customer_requests` for each of the day's customers, and return the count.

    Request ids are derived from the day and customer id. This is a no-op if the day is already queued.
    """
    table = store.customer_requests
    if day in table.parts():
        return 0
    key_cols = {
        "exec_date": F.lit(day),
        "request_id": F.lower(F.hex(fingerprint(F.lit(day), "cust_uuid"))),
    }
    table.replace_partitions(
        customer_requests(filter_by_days(snapshots, [day])).withColumns(key_cols), [day]
    )
    appended_count = table.read([day]).count()
    logger.info("Appended %d requests to %s.", appended_count, table.path)
    return appended_count


def process_customer_requests(
    store: Store, snapshots: DataFrame, run_status: DataFrame, service: ModelService
) -> RequestTotals:
    """Queue requests for each completed day, oldest first, and run inference on those the model has not answered."""
    requests = store.customer_requests
    output_path = store.path(_CUSTOMER_RESPONSES)
    answered_count = run_batch_inference(requests.read(), output_path, service).answered
    appended_count = 0
    for day in sorted(
        set(list_completed_days(snapshots, run_status)) - set(requests.parts())
    ):
        appended_count += queue_customer_requests(store, snapshots, day)
        answered_count += run_batch_inference(
            requests.read([day]), output_path, service
        ).answered
    logger.info(
        "Appended %d requests; %s answered %d.",
        appended_count,
        service.name,
        answered_count,
    )
    return RequestTotals(appended_count, answered_count)


def customer_responses(store: Store) -> DataFrame:
    """Return all stored responses to customer requests, with each request's `exec_date` and `cust_uuid`."""
    requests = store.customer_requests.read().select(
        "request_id", "exec_date", "cust_uuid"
    )
    return store.table(_CUSTOMER_RESPONSES).read().join(requests, "request_id")


def run_batch_inference(
    requests: DataFrame,
    output_path: str,
    service: ModelService,
    key: str = "request_id",
) -> InferenceReport:
    """Run inference on the JSON `request` of each `key` that has no row for this `model_name` at `output_path`."""
    table = Table(requests.sparkSession, output_path)
    model_filter = F.col("model_name") == service.name
    pending = (
        requests.select(key, "request")
        .dropDuplicates([key])
        .withColumn("model_name", F.lit(service.name))
    )
    if table.exists():
        pending = pending.join(table.read().filter(model_filter), key, "left_anti")
    answered_count = _write_in_chunks(table, pending, key, batch_infer, service)
    report = InferenceReport(
        table,
        answered_count,
        dict(table.read().filter(model_filter).groupBy("outcome").count().collect()),
    )
    logger.info(
        "Batch inference finished with %s; the responses are in %s.",
        report.outcomes,
        table.path,
    )
    return report


def _write_in_chunks(
    table: Table,
    pending: DataFrame,
    key: str,
    infer_fn: Callable[[DataFrame, ModelService], DataFrame],
    service: ModelService,
) -> int:
    pending = checkpoint_df(pending)
    pending_count = pending.count()
    chunk_count = math.ceil(pending_count / service.calls_per_commit)
    if chunk_count > 1:
        queue = Table(
            table.spark, new_scratch_dir(table.spark, "queue"), partition_by="chunk"
        )
        chunk_id = F.pmod(F.xxhash64(key), F.lit(chunk_count)).cast("string")
        queue.replace(pending.withColumn("chunk", chunk_id).hint("rebalance", "chunk"))
        for partition in queue.parts():
            table.append(infer_fn(queue.read([partition]).drop("chunk"), service))
    elif chunk_count or not table.exists():
        table.append(infer_fn(pending, service))
    return pending_count
