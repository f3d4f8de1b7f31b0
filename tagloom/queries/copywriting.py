"""Queries that generate marketing copy with a language model. `service` defaults to an offline stub."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.models.service import ModelService
from tagloom.models.stand_ins import (
    COPY_STUB_MODEL,
    REQUEST_STUB_MODEL,
    SECOND_REQUEST_STUB_MODEL,
)
from tagloom.operators import compliance, group_edits, inference, prompts, responses
from tagloom.operators.snapshots import get_latest_completed_day
from tagloom.plans import copywriting
from tagloom.queries.common import RUN_TIME, get_latest_customers, stringify_arrays
from tagloom.scaling.scratch import checkpoint_df
from tagloom.sources.dataset import Dataset
from tagloom.sources.store import Store


def _load_requests_and_responses(dataset: Dataset) -> tuple[DataFrame, DataFrame]:
    return dataset.model_requests, responses.parse_responses(dataset.model_responses)


def render_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each group's prompt for review, without calling a model."""
    return prompts.render_prompts(Dataset(spark, data_dir).marketing_groups).select(
        "group_uuid", "tags", "prompt_text"
    )


def refresh_copy(
    spark: SparkSession, data_dir: str, service: ModelService = COPY_STUB_MODEL
) -> DataFrame:
    """Regenerate every group's copy, write it to the catalogue and flag failed model calls."""
    refreshed = copywriting.refresh_copy(
        Store.scratch(Dataset(spark, data_dir), "marketing_groups"), service
    )
    return refreshed.selectExpr(
        "group_uuid", "marketing_copy", "outcome = 'failed' AS failed"
    )


def refresh_selected_copy(
    spark: SparkSession, data_dir: str, service: ModelService = COPY_STUB_MODEL
) -> DataFrame:
    """Regenerate copy only for the groups in the latest upload."""
    dataset = Dataset(spark, data_dir)
    uploads = dataset.group_uploads
    latest_upload = uploads.filter(
        F.col("received_at") == uploads.selectExpr("max(received_at)").scalar()
    )
    group_ids = checkpoint_df(latest_upload.select("group_uuid"))
    refreshed = copywriting.refresh_copy(
        Store.scratch(dataset, "marketing_groups"), service, group_ids
    )
    return refreshed.select("group_uuid", "marketing_copy", "outcome")


def rematch_with_fresh_copy(
    spark: SparkSession,
    data_dir: str,
    service: ModelService = COPY_STUB_MODEL,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Rerun matching for the latest completed day, refresh all copy and return customers with their group's copy."""
    store = Store.scratch(
        Dataset(spark, data_dir), "customer_tags", "run_status", "marketing_groups"
    )
    return copywriting.rematch_with_fresh_copy(store, service, run_time)


def personalized_copy(
    spark: SparkSession, data_dir: str, service: ModelService = COPY_STUB_MODEL
) -> DataFrame:
    """Generate each customer's copy from the tags shared with their group, with one model call per distinct prompt."""
    dataset = Dataset(spark, data_dir)
    return copywriting.personalize_copy(
        Store.scratch(dataset),
        get_latest_customers(dataset),
        dataset.marketing_groups,
        service,
    )


def build_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue one JSON batch inference request per customer in the latest completed snapshot."""
    dataset = Dataset(spark, data_dir)
    store = Store.scratch(dataset)
    if (day := get_latest_completed_day(dataset.run_status)) is not None:
        copywriting.queue_customer_requests(store, dataset.customer_tags, day)
    return store.customer_requests.read().select("cust_uuid", "user_text", "request")


def answer_customer_requests(
    spark: SparkSession,
    data_dir: str,
    services: Sequence[ModelService] = (REQUEST_STUB_MODEL, SECOND_REQUEST_STUB_MODEL),
) -> DataFrame:
    """Queue a request per completed day and customer, and return one stored response per model and request."""
    dataset = Dataset(spark, data_dir)
    store = Store.scratch(dataset)
    for service in services:
        copywriting.process_customer_requests(
            store, dataset.customer_tags, dataset.run_status, service
        )
    return copywriting.customer_responses(store).select(
        "model_name", "exec_date", "cust_uuid", "outcome", "response"
    )


def batch_infer(
    spark: SparkSession, data_dir: str, service: ModelService = REQUEST_STUB_MODEL
) -> DataFrame:
    """Run batch inference on the table of JSON requests, and return each request's outcome and response."""
    dataset = Dataset(spark, data_dir)
    report = copywriting.run_batch_inference(
        dataset.model_requests, Store.scratch(dataset).path("responses"), service
    )
    return report.responses.read().select("request_id", "outcome", "response")


def parse_model_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the model service's raw JSON responses into cleaned text, an outcome and token counts."""
    return responses.parse_responses(Dataset(spark, data_dir).model_responses).drop(
        "finished_at"
    )


def apply_generated_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each group's latest usable copy to the catalogue, and return it with the source response ID."""
    dataset = Dataset(spark, data_dir)
    groups_table = Store.scratch(dataset, "marketing_groups").marketing_groups
    updated = checkpoint_df(
        inference.apply_generated_copy(
            groups_table.read(),
            responses.get_latest_copy(*_load_requests_and_responses(dataset)),
        )
    )
    groups_table.replace(updated.drop("response_id"))
    return updated.select("group_uuid", "marketing_copy", "response_id")


def retry_unanswered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue requests that have no usable response for retry in another batch."""
    dataset = Dataset(spark, data_dir)
    retry_queue = Store.scratch(dataset).table("retry_requests")
    retry_queue.replace(
        responses.find_unanswered_requests(*_load_requests_and_responses(dataset))
    )
    return retry_queue.read()


def stale_group_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """List groups whose prompt was changed by an upload after their copy was generated. Only these need new copy."""
    dataset = Dataset(spark, data_dir)
    groups = dataset.marketing_groups
    changes = group_edits.changed_cells(
        groups, group_edits.get_bucketed_edits(dataset.group_uploads, groups)
    )
    return stringify_arrays(
        responses.find_stale_copy(
            *_load_requests_and_responses(dataset),
            changes,
            prompts.get_template_columns(),
        )
    )


def model_usage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report calls, usable responses, token usage and latency per business day and group, for cost control."""
    return responses.aggregate_daily_usage(
        *_load_requests_and_responses(Dataset(spark, data_dir))
    )


def copy_compliance_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check generated copy against its group's compliance rule, and flag unapproved copy as `held_back`."""
    dataset = Dataset(spark, data_dir)
    return _build_review_report(
        dataset,
        checkpoint_df(
            responses.get_usable_copy(*_load_requests_and_responses(dataset))
        ),
    )


def review_copy_drafts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each pending draft against its group's compliance rule, and flag unapproved drafts as `held_back`."""
    dataset = Dataset(spark, data_dir)
    return _build_review_report(dataset, checkpoint_df(dataset.copy_drafts.distinct()))


def _build_review_report(dataset: Dataset, marketing_copy: DataFrame) -> DataFrame:
    table = Store.scratch(dataset).table("screened_copy", partition_by="verdict")
    table.replace(
        compliance.review_copy(
            marketing_copy, dataset.marketing_groups, dataset.compliance_checks
        )
    )
    reviewed = table.read().withColumn(
        "failed_checks", F.col("failed_checks").cast("array<string>")
    )
    return stringify_arrays(
        reviewed.withColumn("held_back", F.col("verdict") != "approved")
    )
