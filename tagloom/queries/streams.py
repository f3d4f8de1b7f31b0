"""Queries that replay the stored tables through the streaming jobs in batches, restarting between batches."""

from pyspark.sql import DataFrame, SparkSession

from tagloom.feed_layout import ID_COLUMN, SCORE_COLUMNS
from tagloom.operators.group_edits import UPLOAD_KEY
from tagloom.queries.common import stringify_arrays
from tagloom.sources.dataset import Dataset
from tagloom.sources.store import Store
from tagloom.streaming.customers import LiveGroupSizes, LiveSegments, TagChanges
from tagloom.streaming.deadlines import RequestDeadlines
from tagloom.streaming.groups import EditorSessions, LiveCatalogue, UploadAttribution
from tagloom.streaming.replay import in_order, replay, split_into_batches


def stream_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each customer's current tags and group as feed rows arrive in any order."""
    dataset = Dataset(spark, data_dir)
    job = LiveSegments(
        Store.scratch(dataset), dataset.tag_rules, dataset.marketing_groups
    )
    replay(
        job.store,
        job.writer,
        feed=split_into_batches(dataset.feature_feed, ID_COLUMN, *SCORE_COLUMNS),
    )
    return stringify_arrays(job.read())


def stream_tag_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an event whenever a customer gains or loses a tag, to trigger campaigns and propagate opt-outs."""
    dataset = Dataset(spark, data_dir)
    job = TagChanges(Store.scratch(dataset), lambda: dataset.run_status)
    replay(
        job.store, job.writer, snapshots=in_order(dataset.customer_tags, "exec_date")
    )
    return job.read()


def stream_group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain exact group sizes per run as rows are appended to the audit log."""
    dataset = Dataset(spark, data_dir)
    job = LiveGroupSizes(Store.scratch(dataset))
    log = dataset.assignment_log.select("create_datetime", "cust_uuid", "group_uuid")
    replay(job.store, job.writer, log=split_into_batches(log, *log.columns))
    return job.read()


def stream_group_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge uploads into the catalogue as they arrive, even out of order."""
    dataset = Dataset(spark, data_dir)
    job = LiveCatalogue(Store.scratch(dataset), dataset.marketing_groups)
    replay(
        job.store,
        job.writer,
        uploads=split_into_batches(dataset.group_uploads, *UPLOAD_KEY),
    )
    return stringify_arrays(job.read())


def stream_upload_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the upload and access log streams, flagging uploads with no matching log entry shortly before them."""
    dataset = Dataset(spark, data_dir)
    job = UploadAttribution(Store.scratch(dataset))
    uploads = split_into_batches(
        dataset.group_uploads.select(*UPLOAD_KEY, "line_no"), *UPLOAD_KEY, "line_no"
    )
    replay(
        job.store,
        job.writer,
        uploads=uploads,
        events=split_into_batches(dataset.upload_events, "entry_id"),
    )
    return job.read()


def stream_editor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each account's editing sessions on the group sheets, for change control."""
    dataset = Dataset(spark, data_dir)
    job = EditorSessions(Store.scratch(dataset))
    replay(
        job.store,
        job.writer,
        events=split_into_batches(dataset.upload_events, "entry_id"),
    )
    return job.read()


def stream_request_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the request and response streams and flag requests not answered within fifteen minutes."""
    dataset = Dataset(spark, data_dir)
    job = RequestDeadlines(Store.scratch(dataset))
    requests = split_into_batches(dataset.model_requests.drop("request"), "request_id")
    responses = split_into_batches(
        dataset.model_responses.drop("response"), "response_id"
    )
    replay(job.store, job.writer, requests=requests, responses=responses)
    return job.read()
