"""Tests for cell-level merges of group sheets. The email addresses are synthetic."""

import pytest

from tagloom import schemas
from tagloom.operators import cells, group_edits
from tagloom.operators.upsert import RepeatedKey
from tagloom.plans.group_sync import SyncReport, sync_groups
from tagloom.sources.table import Table
from tests.builders import HOUR, MORNING, expected_rows, collect_rows

STORED_GROUPS = [
    ("g1", ("A", "B"), "c", "p", "d", "m"),
    ("g2", ("A", " B"), "c", "p", "d", None),
    ("g3", ("A", "B"), "c", "p", "d", "m"),
    ("g4", ("A",), "c", "p", "d", "m"),
    ("g5", ("A",), "c", "p", "d", "m"),
]
SHEET_ROWS = [
    ("g1", "['A','C']", "c", "p2", "d", "m"),
    ("g2", "['A', 'B']", None, "p", "d", "new"),
    ("g3", "['B','A']", "c", "p", "d", "m"),
    ("g4", None, "c", "p", "d", "m"),
    ("g9", "['Z']", "c", "p", "d", "m"),
]


@pytest.fixture
def groups(table):
    return table(schemas.MARKETING_GROUPS, *STORED_GROUPS)


@pytest.fixture
def sheet(table):
    return group_edits.parse_tag_lists(table(schemas.GROUP_SHEET, *SHEET_ROWS))


@pytest.fixture
def events(table):
    payload = (
        "storage.objects.create",
        "projects/_/buckets/group-sheets/objects/a.csv",
        ("ann@example.com",),
    )
    log_entry = (
        1,
        MORNING,
        "projects/demo/logs/data_access",
        ("gcs_bucket", ("group-sheets",)),
        payload,
    )
    return table(schemas.UPLOAD_EVENTS, log_entry)


def upload(table, object_name, received_at, rows):
    return table(
        schemas.GROUP_UPLOADS,
        *(
            (object_name, received_at, row_number, *row)
            for row_number, row in enumerate(rows, 2)
        )
    )


def test_change_log_has_one_row_per_changed_cell_and_ignores_nulls(groups, sheet):
    change_log_df = cells.build_change_log(groups, sheet, "group_uuid")
    assert collect_rows(change_log_df) == expected_rows(
        ("g1", "tags", "A,B", "A,C"),
        ("g1", "prompt", "p", "p2"),
        ("g3", "tags", "A,B", "B,A"),
        ("g4", "tags", "A", ""),
    )
    assert collect_rows(group_edits.count_changes(change_log_df)) == expected_rows(
        (4, 3)
    )


@pytest.mark.parametrize(("mode", "prompt"), [("all", "p2"), ("first_changed", "p")])
def test_merge_updates_cells_without_inserting_or_deleting_groups(
    groups, sheet, mode, prompt
):
    assert collect_rows(
        cells.merge_changed_columns(groups, sheet, "group_uuid", mode)
    ) == expected_rows(
        ("g1", ("A", "C"), "c", prompt, "d", "m"),
        STORED_GROUPS[1],
        ("g3", ("B", "A"), "c", "p", "d", "m"),
        ("g4", (), "c", "p", "d", "m"),
        STORED_GROUPS[4],
    )


def test_merge_applies_all_changes_and_rejects_duplicate_keys(groups, sheet):
    assert cells.build_change_log(
        cells.merge_changed_columns(groups, sheet, "group_uuid"), sheet, "group_uuid"
    ).isEmpty()
    with pytest.raises(RepeatedKey):
        cells.merge_changed_columns(groups, sheet.union(sheet), "group_uuid")


def test_sync_derives_compared_columns_from_catalogue_schema(
    store, table, groups, events
):
    store.marketing_groups.replace(
        groups.selectExpr("group_uuid", "tags", "5 AS budget", "'x' AS owner")
    )
    upload_df = upload(table, "a.csv", MORNING, SHEET_ROWS[1:2]).selectExpr(
        "*", "7 AS budget"
    )
    sync_groups(store, upload_df, events)

    assert collect_rows(
        store.marketing_groups.read().filter("budget != 5")
    ) == expected_rows(("g2", ("A", " B"), 7, "x"))
    assert collect_rows(store.group_change_log.read()) == expected_rows(
        ("a.csv", MORNING, "202503060600", "ann@example.com", "g2", "budget", "5", "7")
    )


def test_interrupted_or_repeated_sync_applies_and_logs_each_upload_once(
    store, table, groups, events, monkeypatch
):
    def raise_interrupt(*args, **kwargs):
        raise KeyboardInterrupt

    store.marketing_groups.replace(groups)
    uploads_df = upload(table, "a.csv", MORNING, SHEET_ROWS).union(
        upload(table, "twice.csv", MORNING, [SHEET_ROWS[0], SHEET_ROWS[0]])
    )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "replace", raise_interrupt)
        sync_groups(store, uploads_df, events)
    assert collect_rows(store.marketing_groups.read()) == expected_rows(*STORED_GROUPS)

    assert sync_groups(store, uploads_df, events) == SyncReport(
        1, 1, changed_cells=4, changed_groups=3
    )
    uploads_df = uploads_df.union(
        upload(table, "b.csv", MORNING + HOUR, [("g4", "A", None, None, None, None)])
    )
    assert sync_groups(store, uploads_df, events) == SyncReport(
        1, 0, changed_cells=1, changed_groups=1
    )
    assert sync_groups(store, uploads_df, events) == SyncReport()

    assert collect_rows(store.group_change_log.read(), "executor") == expected_rows(
        *[("ann@example.com",)] * 4, ("Unknown user",)
    )
    assert collect_rows(
        store.upload_reports.read().filter("NOT accepted"), "object_name"
    ) == expected_rows(("twice.csv",))
    assert STORED_GROUPS[3] in collect_rows(store.marketing_groups.read())


@pytest.mark.parametrize(
    "syncs", [[[2], [1], [0]], [[1], [0, 2]], [[0, 2], [1]]], ids=str
)
def test_out_of_order_batches_produce_same_catalogue_and_consistent_change_log(
    store, table, groups, events, syncs
):
    sheet_rows = [
        ("g1", "X", "c0", "p0", "d0", None),
        ("g1", None, "c1", "p1", None, None),
        ("g1", "Z", "c", *[None] * 3),
    ]
    store.marketing_groups.replace(groups)
    for hours in syncs:
        rows = (
            ("a.csv", MORNING + hour * HOUR, 2, *sheet_rows[hour]) for hour in hours
        )
        sync_groups(store, table(schemas.GROUP_UPLOADS, *rows), events)
    assert collect_rows(store.marketing_groups.read()) == expected_rows(
        ("g1", ("Z",), "c", "p1", "d0", "m"), *STORED_GROUPS[1:]
    )

    current_values = {
        "tags": "A,B",
        "compliance": "c",
        "prompt": "p",
        "description": "d",
    }
    for change in store.group_change_log.read().orderBy("received_at").collect():
        assert change.previous_value == current_values[change.column_name]
        current_values[change.column_name] = change.new_value
    assert list(current_values.values()) == ["Z", "c", "p1", "d0"]


def test_rejected_upload_is_logged_before_any_write(
    store, table, groups, events, monkeypatch, caplog
):
    store.marketing_groups.replace(groups)
    monkeypatch.setattr(Table, "stage", lambda table, df: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        sync_groups(
            store,
            upload(table, "twice.csv", MORNING, [SHEET_ROWS[0], SHEET_ROWS[0]]),
            events,
        )
    assert "Refusing 1 uploads" in caplog.text
