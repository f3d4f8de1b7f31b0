"""Test that the scheduled job ingests each file exactly once and erasure deletes exactly the requested customers."""

import os
from pathlib import Path

import pytest

from tagloom import schemas
from tagloom.operators.deliveries import RunTime
from tagloom.plans import daily
from tagloom.plans.erasure import erase_customers
from tagloom.plans.scheduled import land_uploads, process_new_files
from tagloom.scaling.scratch import delete_scratch, new_scratch_dir
from tagloom.sources.feed_csv import HEADER
from tagloom.sources.store import Store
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


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


@pytest.fixture
def run(spark, store, table, landing):
    store.marketing_groups.replace(make_groups_df(spark, g=["MY_CVS"]))

    def run_at(run_time):
        report = process_new_files(
            store,
            str(landing),
            make_rules_df(spark, MY_3C=1),
            table(schemas.UPLOAD_EVENTS),
            run_time,
        )
        return report.uploads_taken, report.feed_taken

    return run_at


def write_feed_file(landing, received_at, customer):
    landing.mkdir(exist_ok=True)
    (landing / "features.csv").write_text(
        f"{HEADER}\n{csv_line(record(customer, my_3c=5))}\n" if customer else ""
    )
    os.utime(
        landing / "features.csv", (received_at.timestamp(), received_at.timestamp())
    )


def write_sheet_file(landing, received_at, tag):
    path = (
        landing
        / f"uploads/received={RunTime.of(received_at).micros}/groups/master [1].csv"
    )
    path.parent.mkdir(parents=True)
    path.write_text(f"id,tags,c,p,d,m\ng,['{tag}'],,,,\n")


def make_upload_row(received_at, tag):
    return (
        "groups/master.csv",
        received_at,
        2,
        "g",
        f"['{tag}']",
        None,
        None,
        None,
        None,
    )


def inject_commit_failure(monkeypatch, table_name, allowed_commits=0):
    original_commit, attempts = Table._commit, []

    def commit_or_fail(table, version, metadata):
        attempts.extend([table] * table.path.endswith(f"/{table_name}"))
        if len(attempts) > allowed_commits:
            raise KeyboardInterrupt
        original_commit(table, version, metadata)

    monkeypatch.setattr(Table, "_commit", commit_or_fail)


def test_files_with_reused_names_are_ingested_exactly_once_after_arrival(
    store, landing, run
):
    assert run(MORNING) == (0, False)
    write_feed_file(landing, MORNING, "a")
    write_sheet_file(landing, MORNING, "MY_3C")
    write_sheet_file(landing, MORNING + 2 * DAY, "I_FA")
    ingested = [run(MORNING + offset) for offset in (-HOUR, HOUR, HOUR, DAY)]
    assert ingested == [(0, False), (1, True), (0, False), (0, False)]
    write_feed_file(landing, MORNING + 2 * DAY, "b")
    assert run(MORNING + 2 * DAY) == (1, True)
    write_feed_file(landing, MORNING + 2 * DAY + HOUR, None)
    assert run(MORNING + 2 * DAY + HOUR) == (0, False)

    assignments = collect_rows(
        store.assignments.read(), "exec_date", "cust_uuid", "group_uuid"
    )
    assert assignments == expected_rows(("20250306", "a", "g"), ("20250308", "b", ""))
    assert collect_rows(store.run_status.read()) == expected_rows(
        ("20250306", True), ("20250308", True)
    )
    assert collect_rows(store.group_change_log.read(), "object_name") == {
        ("groups/master [1].csv",): 2
    }


def test_uploads_are_batched_into_few_files_with_rows_unchanged(spark, table, landing):
    uploads = table(
        schemas.GROUP_UPLOADS,
        *(make_upload_row(MORNING + n * HOUR / 60, f"T{n}") for n in range(60)),
    )
    land_uploads(uploads.repartition(2), str(landing))
    files = [str(file) for file in landing.rglob("*.parquet")]
    assert len(files) == 2
    assert collect_rows(spark.read.parquet(*files)) == collect_rows(uploads)


def test_batched_uploads_are_ingested_once_when_due_despite_failure_or_late_arrival(
    store, table, landing, run
):
    batch = make_upload_row(MORNING, "A"), make_upload_row(MORNING + DAY, "C")
    land_uploads(table(schemas.GROUP_UPLOADS, *batch), str(landing))
    assert run(MORNING - HOUR) == (0, False)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        inject_commit_failure(patch, "marketing_groups")
        run(MORNING)
    assert [run(MORNING), run(MORNING)] == [(1, False), (0, False)]

    land_uploads(
        table(schemas.GROUP_UPLOADS, make_upload_row(MORNING - HOUR, "late")),
        str(landing),
    )
    write_sheet_file(landing, MORNING + HOUR, "B")
    assert [run(MORNING + DAY), run(MORNING + DAY)] == [(3, False), (0, False)]
    assert collect_rows(store.group_change_log.read(), "new_value") == expected_rows(
        ("A",), ("B",), ("C",)
    )


@pytest.mark.parametrize(
    ("stopped", "allowed"),
    [("marketing_groups", 0), ("assignment_log", 0), ("run_status", 1)],
)
def test_retry_after_commit_failure_applies_each_file_exactly_once(
    store, landing, run, stopped, allowed
):
    write_feed_file(landing, MORNING, "a")
    write_sheet_file(landing, MORNING, "MY_3C")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        inject_commit_failure(patch, stopped, allowed)
        run(MORNING + HOUR)
    run(MORNING + 2 * HOUR)
    assert collect_rows(
        store.assignment_log.read(), "cust_uuid", "group_uuid"
    ) == expected_rows(("a", "g"))
    assert collect_rows(store.group_change_log.read(), "new_value") == expected_rows(
        ("MY_3C",)
    )
    assert collect_rows(store.run_status.read()) == expected_rows(("20250306", True))


def test_interrupted_erasure_completes_on_retry_and_skips_unaffected_partitions(
    spark, table
):
    store = Store(spark, new_scratch_dir(spark, "store"))
    deliveries = {
        MORNING: ["x", "X", None],
        MORNING + DAY: ["kept"],
        MORNING + 2 * DAY: ["x"],
    }
    feed = make_feed_df(
        spark,
        {
            received_at: [record(customer, my_3c=5) for customer in customers]
            for received_at, customers in deliveries.items()
        },
    )
    daily.catch_up(
        store, feed, make_rules_df(spark, MY_3C=1), make_groups_df(spark, g=["MY_3C"])
    )
    unaffected_files = store.customer_tags.read(["20250307"]).inputFiles()
    ids_to_erase = table("cust_uuid string", ("x",), (None,))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        inject_commit_failure(patch, "assignment_log")
        erase_customers(store, ids_to_erase)
    assert store.assignment_log.read().count() == 5

    for stale_dir in erase_customers(store, ids_to_erase).stale:
        delete_scratch(spark, stale_dir)
    for target_table in (store.customer_tags, store.assignments, store.assignment_log):
        all_files_df = spark.read.option("recursiveFileLookup", True).parquet(
            target_table.path
        )
        assert collect_rows(target_table.read(), "cust_uuid") == expected_rows(
            ("X",), (None,), ("kept",)
        )
        assert collect_rows(all_files_df, "cust_uuid") == expected_rows(
            ("X",), (None,), ("kept",)
        )
    assert store.feature_scores.read().isEmpty()
    assert store.customer_tags.read(["20250307"]).inputFiles() == unaffected_files
    rerun_report = erase_customers(store, ids_to_erase)
    assert not any(rerun_report.rewritten.values()) and not rerun_report.stale


def test_erasure_removes_adopted_rows_without_modifying_source_files(
    awkward, store, table
):
    store.adopt(awkward, "customer_tags", "assignment_log")
    erase_customers(store, table("cust_uuid string", ("c1",)))
    for table_name in ("customer_tags", "assignment_log"):
        source_df = getattr(awkward, table_name)
        expected = collect_rows(source_df.filter("NOT cust_uuid <=> 'c1'"))
        assert (
            collect_rows(getattr(store, table_name).read(), *source_df.columns)
            == expected
            != collect_rows(source_df)
        )


def test_delete_scratch_rejects_paths_outside_current_run_scratch_dirs(spark, tmp_path):
    for path in (str(tmp_path), f"{new_scratch_dir(spark, 'own')}/.."):
        with pytest.raises(PermissionError):
            delete_scratch(spark, path)
    assert Path(tmp_path).exists()
