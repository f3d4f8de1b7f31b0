"""Tests for streaming jobs with late data, duplicate rows and retried batches. Email addresses are fictitious."""

from datetime import timedelta
from pathlib import Path
from time import sleep

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tagloom import schemas
from tagloom.operators.group_edits import UPLOAD_KEY, refused_uploads
from tagloom.queries import streams_sql
from tagloom.queries.common import stringify_arrays
from tagloom.streaming.customers import LiveGroupSizes, LiveSegments, TagChanges
from tagloom.streaming.deadlines import RequestDeadlines
from tagloom.streaming.groups import EditorSessions, LiveCatalogue, UploadAttribution
from tagloom.streaming.replay import in_order, replay, split_into_batches
from tagloom.streaming.sinks import MergeOnReadTable
from tests.builders import (
    DAY,
    HOUR,
    MORNING,
    expected_rows,
    make_feed_df,
    make_groups_df,
    record,
    collect_rows,
    make_rules_df,
)
from tests.comparison import assert_same_table, run_sql


@pytest.fixture
def replay_with_a_crash(monkeypatch):
    """Return a runner that replays two batches, crashes after writing the second and retries it on restart."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def crashing_foreach_batch(writer, write_batch):
        def write_and_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("crash")

        return original_foreach_batch(writer, write_and_crash)

    def run(job, **inputs):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="crash"
        ):
            patch.setattr(DataStreamWriter, "foreachBatch", crashing_foreach_batch)
            replay(job.store, job.writer, **inputs)
        replay(
            job.store,
            job.writer,
            **{name: [batches[0].limit(0)] for name, batches in inputs.items()}
        )
        assert not list(Path(job.store.path("_streams")).glob("*/state"))
        return job.read()

    return run


def test_latest_delivery_takes_precedence_and_can_span_batches(
    spark, store, replay_with_a_crash
):
    job = LiveSegments(
        store,
        make_rules_df(spark, MY_3C=1, MY_CVS=1, MY_GAMING=1),
        make_groups_df(spark, g=["MY_CVS"]),
    )
    first_batch = {
        MORNING + HOUR: [record("a", my_3c=1)],
        MORNING: [record("b", my_3c=1)],
    }
    second_batch = {
        MORNING + HOUR: [record("a", my_cvs=1), record("b")],
        MORNING: [record("a", my_gaming=1)],
    }
    assert collect_rows(
        replay_with_a_crash(
            job,
            feed=[make_feed_df(spark, first_batch), make_feed_df(spark, second_batch)],
        )
    ) == expected_rows(
        ("a", MORNING + HOUR, ("MY_3C", "MY_CVS"), "g"), ("b", MORNING + HOUR, (), None)
    )


def test_group_sizes_deduplicate_rows_across_batches(
    awkward, store, replay_with_a_crash
):
    log_df = awkward.assignment_log
    sizes_df = replay_with_a_crash(
        LiveGroupSizes(store), log=[log_df.filter("cust_uuid < 'c2'"), log_df]
    )
    assert_same_table(
        sizes_df, run_sql(awkward.folder, streams_sql.DISTINCT_GROUP_SIZES)
    )


def test_tag_events_are_emitted_exactly_once(awkward, store, replay_with_a_crash):
    snapshot_batches = in_order(awkward.customer_tags, "exec_date", 2)
    events_df = replay_with_a_crash(
        TagChanges(store, lambda: awkward.run_status), snapshots=snapshot_batches
    )
    assert_same_table(events_df, run_sql(awkward.folder, streams_sql.TAG_EVENTS))


def test_catalogue_handles_out_of_order_uploads_and_quarantines_rejects_once(
    awkward, store, replay_with_a_crash
):
    job = LiveCatalogue(store, awkward.marketing_groups)
    uploads_df = awkward.group_uploads
    catalogue_df = replay_with_a_crash(
        job, uploads=split_into_batches(uploads_df, *UPLOAD_KEY, instalments=2)
    )
    assert_same_table(
        stringify_arrays(catalogue_df),
        run_sql(awkward.folder, streams_sql.CATALOGUE_WITH_LAST_UPLOAD),
    )
    rejected_rows = collect_rows(
        uploads_df.join(refused_uploads(uploads_df), UPLOAD_KEY), *UPLOAD_KEY, "line_no"
    )
    assert (
        rejected_rows
        and collect_rows(job.quarantine().read(), *UPLOAD_KEY, "line_no")
        == rejected_rows
    )


def test_upload_attribution_handles_late_log_events(
    awkward, store, replay_with_a_crash
):
    uploads_df = awkward.group_uploads
    events_df = awkward.upload_events
    job = UploadAttribution(store)
    authors_df = replay_with_a_crash(
        job,
        uploads=[uploads_df, uploads_df.limit(0)],
        events=[events_df.limit(0), events_df],
    )
    assert_same_table(
        authors_df, run_sql(awkward.folder, streams_sql.RECENT_UPLOAD_AUTHORS)
    )


def test_responses_can_arrive_before_requests(awkward, store, replay_with_a_crash):
    requests_df = awkward.model_requests
    responses_df = awkward.model_responses
    job = RequestDeadlines(store)
    actual_df = replay_with_a_crash(
        job,
        requests=[requests_df.limit(0), requests_df],
        responses=[responses_df, responses_df.limit(0)],
    )
    assert_same_table(actual_df, run_sql(awkward.folder, streams_sql.REQUEST_DEADLINES))


def test_late_event_merges_sessions_across_midnight(store, table, replay_with_a_crash):
    midnight = MORNING - 6 * HOUR
    gap = timedelta(minutes=30)

    def make_events_df(*offsets):
        payload = (
            "any",
            (None, ("group-sheets",)),
            ("storage.objects.create", None, ("ann@example.com",)),
        )
        return table(
            schemas.UPLOAD_EVENTS,
            *((offset, midnight + offset * gap, *payload) for offset in offsets)
        )

    assert collect_rows(
        replay_with_a_crash(
            EditorSessions(store),
            events=[make_events_df(-1, 1, 3), make_events_df(0, 1)],
        )
    ) == expected_rows(
        ("ann@example.com", midnight - gap, midnight + gap, 3, 3),
        ("ann@example.com", midnight + 3 * gap, midnight + 3 * gap, 1, 1),
    )


def test_merge_on_read_table_compacts_without_double_counting_replayed_batches(
    store, table
):
    sink = MergeOnReadTable(
        store.table("total", "n bigint"),
        lambda df: df.agg(F.sum("n").alias("n")),
        max_parts=2,
    )
    for batch_id in [0, 1, 1, 2, 2, 3, 4, 4]:
        sink.add(table("n bigint", (10**batch_id,)), batch_id)
    assert collect_rows(sink.read()) == expected_rows((11111,))
    assert len(sink.table.parts()) == 2


def test_snapshot_marked_complete_after_arrival_emits_events_once(store, table):
    status_by_day = {"1": True, "2": False, "3": False}
    job = TagChanges(store, lambda: table(schemas.RUN_STATUS, *status_by_day.items()))
    snapshots_df = table(
        schemas.CUSTOMER_TAGS,
        ("c", ["A"], "1"),
        ("c", ["A", "I_DONTMKT"], "2"),
        ("c", ["I_DONTMKT"], "3"),
    )
    replay(store, job.writer, snapshots=[snapshots_df])
    assert job.read().isEmpty()

    status_by_day["3"] = True
    sleep(1)
    unchanged_stream = store.spark.readStream.schema(snapshots_df.schema).parquet(
        store.path("inbox/snapshots")
    )
    job.writer(unchanged_stream).trigger(availableNow=True).start().awaitTermination()
    assert collect_rows(job.read()) == expected_rows(
        ("3", "c", "I_DONTMKT", "gained"), ("3", "c", "A", "lost")
    )

    status_by_day["2"] = True
    for _ in range(2):
        job.release()
    assert collect_rows(job.read()) == expected_rows(
        ("2", "c", "I_DONTMKT", "gained"), ("3", "c", "A", "lost")
    )


def test_single_row_batch_writes_state_and_result_incrementally(spark, store, table):
    def count_rows_on_disk(table_name):
        return (
            spark.read.option("recursiveFileLookup", True)
            .parquet(store.path(table_name))
            .count()
        )

    requests_df = table(
        schemas.MODEL_REQUESTS,
        *((n, MORNING + n % 2 * DAY, "g", "{}") for n in range(50))
    )
    responses_df = table(
        schemas.MODEL_RESPONSES, (1, 8, MORNING + timedelta(minutes=15), "{}", None)
    )
    job = RequestDeadlines(store)
    replay(
        store,
        job.writer,
        requests=[requests_df, requests_df.limit(0)],
        responses=[responses_df.limit(0), responses_df],
    )

    assert collect_rows(job.read().filter("NOT missed"), "request_id") == expected_rows(
        (8,)
    )
    assert (
        count_rows_on_disk("request_evidence"),
        count_rows_on_disk("request_deadlines"),
    ) == (50 + 2, 50 + 1)
