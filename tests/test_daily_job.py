"""Tests for the daily and rematch jobs: stored output and recovery from interrupted runs."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tagloom import schemas
from tagloom.operators.deliveries import RunTime
from tagloom.operators.snapshots import get_latest_completed_day
from tagloom.operators.upsert import RepeatedKey
from tagloom.plans import daily, landing, rematch, status, upkeep
from tagloom.sources.feed_csv import HEADER
from tagloom.sources.table import Table
from tests.awkward_tables import csv_line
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

DELIVERIES = {
    MORNING: [record("a", my_3c=900), record("b", my_cvs=900)],
    MORNING + HOUR: [record("a", my_cvs=900), record(None, my_3c=900)],
    MORNING + DAY: [record("b", my_gaming=900), record("c", my_3c=1)],
}

FINAL_STATE = {
    "run_status": expected_rows(("20250306", True), ("20250307", True)),
    "customer_tags": expected_rows(
        ("a", ("MY_CVS",), "20250306"),
        (None, ("MY_3C",), "20250306"),
        ("b", ("MY_GAMING",), "20250307"),
    ),
    "assignments": expected_rows(
        ("20250306", "a", "shops", 1),
        ("20250306", None, "tech", 1),
        ("20250307", "b", "", 0),
    ),
    "assignment_log": expected_rows(
        ("202503060600", "a", ("MY_3C",), "tech", ("MY_3C",)),
        ("202503060600", "b", ("MY_CVS",), "shops", (" MY_CVS",)),
        ("202503060700", "a", ("MY_CVS",), "shops", (" MY_CVS",)),
        ("202503060700", None, (), "tech", ("MY_3C",)),
        ("202503070600", "b", ("MY_GAMING",), "", ()),
    ),
}


@pytest.fixture
def settings(spark):
    return make_rules_df(spark, MY_3C=500, MY_CVS=500, MY_GAMING=500), make_groups_df(
        spark, tech=["MY_3C"], shops=[" MY_CVS"]
    )


def read_store_state(store):
    return {
        name: collect_rows(getattr(store, name).read().drop("run_id"))
        for name in FINAL_STATE
    }


def get_table_versions(store):
    return {name: getattr(store, name).version() for name in FINAL_STATE}


def write_feed_file(landing_dir, run_time, *extra_lines):
    feed_path = landing_dir / f"delivery={RunTime.of(run_time).micros}" / "features.csv"
    feed_path.parent.mkdir(parents=True, exist_ok=True)
    feed_path.write_text(
        "\n".join([HEADER, *map(csv_line, DELIVERIES[run_time]), *extra_lines])
    )
    return str(feed_path)


def test_catch_up_stores_latest_delivery_per_day_and_logs_all_deliveries(
    spark, store, settings
):
    feed_df = make_feed_df(spark, DELIVERIES)
    assert len(daily.catch_up(store, feed_df, *settings)) == 3
    assert read_store_state(store) == FINAL_STATE
    assert collect_rows(
        store.feature_scores.read(), "cust_uuid", "MY_3C", "I_VIP"
    ) == expected_rows(("b", None, 0), ("c", 1, 0))

    versions_before = get_table_versions(store)
    assert daily.catch_up(store, feed_df, *settings) == []
    assert get_table_versions(store) == versions_before


def test_daily_runs_are_idempotent_and_order_independent(
    spark, store, settings, tmp_path
):
    for run_time in [MORNING + HOUR, MORNING + DAY, MORNING]:
        assert daily.run_daily(
            store, write_feed_file(tmp_path, run_time), *settings, run_time
        )
    assert daily.run_daily(
        store,
        make_feed_df(spark, {MORNING: DELIVERIES[MORNING + HOUR]}),
        *settings,
        MORNING + HOUR,
    )
    assert read_store_state(store) == FINAL_STATE


@pytest.mark.parametrize("stopped_table", ["feature_scores", *FINAL_STATE])
def test_restart_completes_interrupted_run_exactly_once(
    spark, store, settings, monkeypatch, stopped_table
):
    feed_df = make_feed_df(spark, DELIVERIES)
    daily.catch_up(
        store, feed_df.filter(feed_df.received_at < MORNING + DAY), *settings
    )
    original_commit = Table._commit

    def interrupt_before_commit(table, version, metadata):
        if table.path.endswith(f"/{stopped_table}") and status.get_pending_deliveries(
            store
        ):
            raise KeyboardInterrupt
        original_commit(table, version, metadata)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "_commit", interrupt_before_commit)
        daily.catch_up(store, feed_df, *settings)
    assert collect_rows(store.run_status.read()) == expected_rows(
        ("20250306", True), ("20250307", False)
    )

    assert len(daily.catch_up(store, feed_df, *settings)) == (
        0 if stopped_table == "run_status" else 1
    )
    assert read_store_state(store) == FINAL_STATE


def test_interrupted_rerun_stays_incomplete_until_reprocessed(spark, store, settings):
    feed_df = make_feed_df(spark, {MORNING: DELIVERIES[MORNING]})
    daily.catch_up(store, feed_df, *settings)
    daily.DailyRun(store, feed_df, *settings, [RunTime.of(MORNING)]).open_days()

    daily.catch_up(store, make_feed_df(spark, {}), *settings)
    assert collect_rows(store.run_status.read()) == expected_rows(("20250306", False))
    assert daily.catch_up(store, feed_df, *settings) == [RunTime.of(MORNING)]
    assert collect_rows(store.run_status.read()) == expected_rows(("20250306", True))


def test_restart_without_run_time_resumes_incomplete_run_from_same_day(
    spark, store, settings, monkeypatch
):
    clock = iter([MORNING, MORNING + HOUR])
    monkeypatch.setattr(daily, "datetime", SimpleNamespace(now=lambda tz: next(clock)))
    feed_df = make_feed_df(spark, {MORNING: [record("a", my_3c=900)]})
    with monkeypatch.context() as patch:
        patch.setattr(daily.DailyRun, "close_days", lambda run: None)
        daily.run_daily(store, feed_df, *settings)

    daily.run_daily(store, feed_df, *settings)
    assert collect_rows(
        store.assignment_log.read(), "create_datetime"
    ) == expected_rows(("202503060600",))
    assert collect_rows(store.run_status.read()) == expected_rows(("20250306", True))


def test_missing_feed_writes_nothing(spark, store, settings, tmp_path):
    for feed in [str(tmp_path / "missing.csv"), str(tmp_path), make_feed_df(spark, {})]:
        assert not daily.run_daily(store, feed, *settings, MORNING)
    assert not Path(store.folder).exists()


def test_processed_empty_or_header_only_file_leaves_store_unchanged(
    store, settings, tmp_path
):
    feed_path = write_feed_file(tmp_path, MORNING)
    assert daily.run_daily(store, feed_path, *settings, MORNING)
    versions_before = get_table_versions(store)
    assert not daily.run_daily(store, feed_path, *settings, MORNING + DAY)
    for content in ("", HEADER):
        Path(feed_path).write_text(content)
        assert not daily.run_daily(store, feed_path, *settings, MORNING + HOUR)
    assert get_table_versions(store) == versions_before


def test_delivery_without_tagged_customers_clears_date_partition(
    spark, store, settings
):
    daily.run_daily(
        store, make_feed_df(spark, {MORNING: DELIVERIES[MORNING]}), *settings, MORNING
    )
    daily.run_daily(
        store, make_feed_df(spark, {MORNING: [record("a")]}), *settings, MORNING + HOUR
    )
    assert store.customer_tags.read().isEmpty() and store.assignments.read().isEmpty()
    assert get_latest_completed_day(store.run_status.read()) == "20250306"


def test_rejected_delivery_leaves_day_incomplete_until_fixed(store, settings, tmp_path):
    landing_dir = tmp_path / "landing"
    write_feed_file(landing_dir, MORNING)
    # Append a synthetic line with too few fields.
    malformed_path = write_feed_file(
        landing_dir, MORNING + HOUR, "a,made-up,short,line"
    )
    write_feed_file(landing_dir, MORNING + DAY)

    for expected_segmented in (2, 0):
        report = landing.segment_landed_files(store, str(landing_dir), *settings)
        assert (len(report.segmented), report.refused) == (
            expected_segmented,
            {RunTime.of(MORNING + HOUR): 1},
        )
        assert collect_rows(store.run_status.read()) == expected_rows(
            ("20250306", False), ("20250307", True)
        )
    assignments = collect_rows(
        store.assignments.read(["20250306"]), "cust_uuid", "group_uuid"
    )
    assert assignments == expected_rows(("a", "tech"), ("b", "shops"))
    assert Path(malformed_path).exists()

    write_feed_file(landing_dir, MORNING + HOUR)
    assert landing.segment_landed_files(
        store, str(landing_dir), *settings
    ).segmented == [RunTime.of(MORNING + HOUR)]
    assert read_store_state(store) == FINAL_STATE


def test_malformed_file_raises_and_writes_only_incomplete_status(
    store, settings, tmp_path
):
    with pytest.raises(daily.MalformedFeed):
        daily.run_daily(
            store, write_feed_file(tmp_path, MORNING, HEADER), *settings, MORNING
        )
    assert [path.name for path in Path(store.folder).iterdir()] == ["run_status"]
    assert collect_rows(store.run_status.read()) == expected_rows(("20250306", False))


@pytest.fixture
def history(spark, store, table):
    status_rows = [("20250301", True), ("20250302", True), ("20250303", False)]
    store.run_status.replace(table(schemas.RUN_STATUS, *status_rows))
    store.customer_tags.replace_partitions(
        table(
            schemas.CUSTOMER_TAGS, *(("a", ["X", day], day) for day, _ in status_rows)
        )
    )
    store.marketing_groups.replace(make_groups_df(spark, old=["X"]))
    return store


def test_rematch_overwrites_only_latest_completed_day_and_appends_to_log(
    spark, history
):
    rematch.backfill_assignments(history)
    rematch.rematch_latest(history, MORNING)
    history.marketing_groups.replace(make_groups_df(spark, new=["X"]))
    for _ in range(2):
        assert rematch.rematch_latest(history, MORNING + HOUR).exec_date == "20250302"

    assignments = collect_rows(history.assignments.read(), "exec_date", "group_uuid")
    assert assignments == expected_rows(("20250301", "old"), ("20250302", "new"))
    log_rows = collect_rows(
        history.assignment_log.read(), "create_datetime", "group_uuid"
    )
    assert log_rows == expected_rows(("202503060600", "old"), ("202503060700", "new"))
    assert history.customer_tags.version() == history.run_status.version() == 1


def test_backfill_fills_missing_days_and_recomputes_when_catalogue_changes(
    spark, table, history
):
    rematch.backfill_assignments(history, days_per_commit=1)
    status.upsert_status(history, table(schemas.RUN_STATUS, ("20250303", True)))
    rematch.backfill_assignments(history, days_per_commit=1)
    assert history.assignments.version() == 3

    history.marketing_groups.replace(make_groups_df(spark, new=["X"]))
    assert collect_rows(
        rematch.backfill_assignments(history), "group_uuid"
    ) == expected_rows(*[("new",)] * 3)


def test_status_upsert_rejects_duplicate_dates_before_writing(table, history):
    with pytest.raises(RepeatedKey):
        status.upsert_status(
            history, table(schemas.RUN_STATUS, ("20250309", True), ("20250309", True))
        )
    assert history.run_status.version() == 1


def test_current_tags_update_resumes_after_last_applied_day(table, history):
    snapshots_df = history.customer_tags.read()
    upkeep.update_current_tags(
        history, snapshots_df, table(schemas.RUN_STATUS, ("20250301", True))
    )
    current_tags_df = upkeep.update_current_tags(
        history, snapshots_df, history.run_status.read()
    )
    assert collect_rows(current_tags_df) == expected_rows(
        ("a", "20250301", "20250302", ("20250302", "X"))
    )
    assert history.current_tags.version() == 2
