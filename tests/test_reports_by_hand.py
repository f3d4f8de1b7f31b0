"""Test the reports on a small synthetic dataset against results calculated by hand from each report's definition."""

import json
from collections import Counter
from math import log

import pytest

from tagloom import schemas
from tagloom.queries import (
    catalogue,
    copywriting,
    feed_reports,
    group_edits,
    history,
    segmentation,
)
from tests.builders import (
    DAY,
    HOUR,
    MORNING,
    make_feed_df,
    make_groups_df,
    record,
    collect_rows,
)

A = "MY_3C"
B = "MY_CVS"
C = "MY_GAMING"
FOOD = "MY_FOODIE"
Z = "ZZZ"
D1, D2, D3, D4, D5 = (f"2025030{day}" for day in range(1, 6))
R1, R2, R3 = f"{D1}0600", f"{D2}0600", f"{D2}1800"
FIRST, SECOND = MORNING, MORNING + DAY


@pytest.fixture(scope="module")
def folder(spark, table, tmp_path_factory):
    snapshots = {
        D1: {"a": [A, B], "b": [A]},
        D2: {"a": [Z]},
        D3: {"a": [f" {A}", A], None: [C]},
        D4: {"a": [B, A], "b": [A], "c": [B, C], "d": [Z]},
    }
    edits = [
        ("g1", f"['{B}']", None),
        ("g2", f"['{A}']", "new topic"),
        ("g2", f"['{A}']", "topic g2"),
    ]
    response = json.dumps({"candidates": [{"content": {"parts": [{"text": "fresh"}]}}]})
    first_delivery = [
        record("a", my_3c=520),
        record("a", my_3c=100, i_fa="Y"),
        record("b", my_3c=900, my_cvs=2000),
    ]
    tables = {
        "run_status": table(
            schemas.RUN_STATUS,
            (D1, True),
            (D2, False),
            (D3, True),
            (D4, True),
            (D5, False),
        ),
        "customer_tags": table(
            schemas.CUSTOMER_TAGS,
            *((*row, day) for day, rows in snapshots.items() for row in rows.items()),
        ),
        "marketing_groups": make_groups_df(
            spark, g1=[A, B], g2=[A], g3=[B, C, FOOD], g4=[], g5=["typo", "I_FA"]
        ),
        "tag_rules": table(
            schemas.TAG_RULES,
            (A, 500, True),
            (B, 500, True),
            (C, 500, False),
            (FOOD, 500, True),
        ),
        "feature_feed": make_feed_df(
            spark,
            {FIRST: first_delivery, SECOND: [record("a", my_3c=940, i_fa="TRUE")]},
        ),
        "assignment_log": table(
            schemas.ASSIGNMENT_LOG,
            *(
                (run, customer, [A], "g1", [A, B])
                for run, customer in [
                    (R1, "a"),
                    (R1, "b"),
                    (R1, "b"),
                    (R2, "a"),
                    (R3, None),
                ]
            ),
            (R2, "a", [A], "g2", [B]),
            (R2, "b", [Z], "", []),
            (R3, "a", [A, "I_DONTMKT"], "gone", [A]),
        ),
        "group_uploads": table(
            schemas.GROUP_UPLOADS,
            *(
                ("s.csv", FIRST + n * HOUR, 2, *edit[:2], None, edit[2], None, None)
                for n, edit in enumerate(edits)
            ),
        ),
        "upload_events": table(schemas.UPLOAD_EVENTS),
        "model_requests": table(
            schemas.MODEL_REQUESTS,
            (1, FIRST - HOUR, "g1", "{}"),
            (2, SECOND, "g2", "{}"),
        ),
        "model_responses": table(
            schemas.MODEL_RESPONSES,
            (1, 1, SECOND, response, None),
            (2, 2, SECOND, response, None),
        ),
    }
    path = tmp_path_factory.mktemp("by-hand")
    for table_name, df in tables.items():
        df.coalesce(1).write.parquet(str(path / f"{table_name}.parquet"))
    return str(path)


def make_case(query, columns, *rows, where="true"):
    return pytest.param(query, columns.split(), where, rows, id=query.__name__)


def round_rows(rows):
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


HISTORY_CASES = [
    make_case(
        history.tag_reach_daily,
        "tag exec_date holders share holders_change",
        *[(A, D1, 2, 1.0, None), (A, D3, 1, 0.5, -1), (A, D4, 2, 0.5, 1)],
        *[(B, D1, 1, 0.5, None), (B, D3, 0, 0.0, -1), (B, D4, 2, 0.5, 2)],
        *[(C, D1, 0, 0.0, None), (C, D3, 1, 0.5, 1), (C, D4, 1, 0.25, 0)],
        *[(Z, D1, 0, 0.0, None), (Z, D3, 0, 0.0, 0), (Z, D4, 1, 0.25, 1)],
    ),
    make_case(
        history.tag_cooccurrence,
        "exec_date tag_a tag_b holders lift",
        *[(D1, A, B, 1, 1.0), (D4, A, B, 1, 1.0), (D4, B, C, 1, 2.0)],
    ),
    make_case(
        history.tag_spells,
        "cust_uuid tag first_date last_date day_count ongoing",
        *[
            ("a", A, D1, D4, 3, True),
            ("a", B, D1, D1, 1, False),
            ("b", A, D1, D1, 1, False),
        ],
        *(
            (customer, tag, D4, D4, 1, True)
            for customer, tag in [("a", B), ("b", A), ("c", B), ("c", C), ("d", Z)]
        ),
    ),
    make_case(
        history.group_size_trend,
        "group_uuid create_datetime customers share customers_change",
        *[("g1", R1, 2, 1.0, None), ("g1", R2, 1, 0.5, -1), ("g1", R3, 0, 0.0, -1)],
        *[("", R1, 0, 0.0, None), ("", R2, 1, 0.5, 1), ("", R3, 0, 0.0, -1)],
        *[("gone", R1, 0, 0.0, None), ("gone", R2, 0, 0.0, 0), ("gone", R3, 1, 1.0, 1)],
    ),
    make_case(
        history.group_migration,
        "create_datetime from_group to_group customers",
        *[
            (R2, "g1", "g1", 1),
            (R2, "g1", "", 1),
            (R3, "g1", "gone", 1),
            (R3, "", None, 1),
        ],
    ),
    make_case(
        history.assignment_history,
        "cust_uuid group_uuid valid_from valid_to run_count",
        *[
            ("a", "g1", R1, R3, 2),
            ("a", "gone", R3, None, 1),
            ("b", "g1", R1, R2, 1),
            ("b", "", R2, None, 1),
        ],
    ),
    make_case(
        history.group_retention,
        "cohort_run group_uuid runs_later cohort_size retained",
        *[(R1, "g1", 0, 2, 2), (R1, "g1", 1, 2, 1), (R1, "g1", 2, 2, 0)],
    ),
    make_case(
        history.verify_assignment_log,
        "create_datetime log_rows surplus_rows conflicting_customers unjustified_rows retired_rows outdated_rows",
        *[(R1, 3, 1, 0, 0, 0, 0), (R2, 3, 1, 1, 1, 0, 1), (R3, 2, 0, 0, 0, 1, 0)],
    ),
    make_case(
        history.opt_out_exposure,
        "create_datetime group_uuid customers opted_out",
        *[(R1, "g1", 2, 0), (R2, "g1", 1, 0), (R2, "g2", 1, 0), (R3, "gone", 1, 1)],
    ),
    make_case(
        history.compact_assignment_log,
        "log_date group_uuid stored_rows original_rows",
        *[
            (D1, "g1", 2, 3),
            (D2, "g1", 2, 2),
            (D2, "g2", 1, 1),
            (D2, "", 1, 1),
            (D2, "gone", 1, 1),
        ],
    ),
    make_case(
        history.run_completeness,
        "exec_date status snapshot_rows log_rows feed_rows verdict",
        *[
            (D1, True, 2, 3, 0, "complete"),
            (D3, True, 2, 0, 0, "complete"),
            (D4, True, 4, 0, 0, "complete"),
        ],
        *[(D2, False, 1, 5, 0, "half_written"), (D5, False, 0, 0, 0, "failed")],
        *[
            ("20250306", None, 0, 0, 3, "waiting"),
            ("20250307", None, 0, 0, 1, "waiting"),
        ],
    ),
]

CATALOGUE_CASES = [
    make_case(
        catalogue.top_groups_per_customer,
        "cust_uuid match_rank group_uuid tag_overlap shared_tags missing_tags",
        *[
            ("a", 1, "g1", 2, f"{A},{B}", ""),
            ("a", 2, "g2", 1, A, ""),
            ("a", 3, "g3", 1, B, f"{FOOD},{C}"),
        ],
        *[("b", 1, "g1", 1, A, B), ("b", 2, "g2", 1, A, "")],
        *[("c", 1, "g3", 2, f"{B},{C}", FOOD), ("c", 2, "g1", 1, B, A)],
    ),
    make_case(
        segmentation.score_group_pairs,
        "cust_uuid group_uuid tag_overlap",
        *[("a", "g1", 2), ("a", "g2", 1), ("b", "g2", 1)],
    ),
    make_case(
        catalogue.jaccard_group_match,
        "cust_uuid group_uuid similarity",
        *[("a", "g1", 1.0), ("b", "g2", 1.0), ("c", "g3", 2 / 3), ("d", "", 0.0)],
    ),
    make_case(
        catalogue.group_contest_report,
        "group_uuid candidates sole_wins ties_won ties_lost",
        *[
            ("g1", 3, 1, 1, 0),
            ("g2", 2, 0, 0, 1),
            ("g3", 2, 1, 0, 0),
            ("g4", 0, 0, 0, 0),
            ("g5", 0, 0, 0, 0),
        ],
    ),
    make_case(
        catalogue.full_and_near_matches,
        "group_uuid tag full_matches missing_only_this",
        *[
            ("g1", A, 1, 1),
            ("g1", B, 1, 1),
            ("g2", A, 2, 2),
            ("g3", B, 0, 0),
            ("g3", C, 0, 0),
            ("g3", FOOD, 0, 1),
        ],
        *[("g5", "typo", 0, 0), ("g5", "I_FA", 0, 0)],
    ),
    make_case(
        catalogue.unserved_tags,
        "tag holders listing_groups served unmatched",
        *[(A, 2, 2, 2, 0), (B, 2, 2, 2, 0), (C, 1, 1, 1, 0), (Z, 1, 0, 0, 1)],
    ),
    make_case(
        catalogue.lint_group_tags,
        "group_uuid tag holders verdict",
        *[
            ("g1", A, 2, "ok"),
            ("g1", B, 2, "ok"),
            ("g2", A, 2, "ok"),
            ("g3", B, 2, "ok"),
            ("g3", C, 1, "rule_off"),
        ],
        *[("g3", FOOD, 0, "no_holders"), ("g4", None, 0, "no_tags")],
        *[("g5", "typo", 0, "unknown_tag"), ("g5", "I_FA", 0, "no_rule")],
    ),
    make_case(
        catalogue.group_edit_impact,
        "from_group to_group customers",
        *[("g1", "g1", 1), ("g1", "g2", 1), ("g3", "g3", 1), ("", "", 1)],
    ),
    make_case(
        catalogue.group_score_profile,
        "group_uuid score_name members mean_score overall_mean",
        *[
            ("g1", "my_3c", 3, (310 + 900 + 940) / 3, 2150 / 3),
            ("g1", "my_cvs", 0, None, None),
        ],
        where="score_name IN ('my_3c', 'my_cvs')",
    ),
    make_case(
        catalogue.group_audience_overlap,
        "group_a group_b audience_a audience_b shared similarity",
        *[("g1", "g2", 3, 2, 2, 2 / 3), ("g1", "g3", 3, 1, 1, 1 / 3)],
    ),
    make_case(
        catalogue.group_families,
        "group_uuid family_id family_size",
        *[
            ("g1", "g1", 2),
            ("g2", "g1", 2),
            ("g3", "g3", 1),
            ("g4", "g4", 1),
            ("g5", "g5", 1),
        ],
    ),
    make_case(
        catalogue.greedy_group_cover,
        "pick_no group_uuid added covered",
        (1, "g1", 3, 3),
    ),
    make_case(
        group_edits.reverted_group_edits,
        "group_uuid column_name new_value received_at undone_from",
        ("g2", "prompt", "topic g2", FIRST + 2 * HOUR, FIRST + HOUR),
    ),
    make_case(
        copywriting.stale_group_copy,
        "group_uuid changed_columns last_changed_at copy_requested_at",
        ("g1", "tags", FIRST, FIRST - HOUR),
    ),
]

# One bin has a row in both deliveries, two bins have a row only in the first delivery, and nine bins are empty.
EXPECTED_DRIFT = (2 + 9) * (1 / 13 - 1 / 15) * log(15 / 13) + 2 * (
    1 / 13 - 2 / 15
) * log(15 / 26)

FEED_CASES = [
    make_case(
        feed_reports.profile_feed_columns,
        "column_name null_count distinct_count odd_count",
        *[
            ("identifier_id", 0, 2, 0),
            ("my_cvs", 2, 1, 1),
            ("i_fa", 2, 1, 1),
            ("my_3c", 0, 3, 0),
        ],
        where="row_count = 3 AND null_count < 3",
    ),
    make_case(
        feed_reports.conflicting_feed_rows,
        "received_at identifier_id row_count distinct_rows conflicting_columns",
        (FIRST, "a", 2, 2, "i_fa,my_3c"),
    ),
    make_case(
        feed_reports.score_change_log,
        "cust_uuid received_at tag_name previous_score new_score",
        *[("a", SECOND, A, 520, 940), ("a", SECOND, "I_FA", 0, 1000)],
    ),
    make_case(
        feed_reports.score_drift,
        "received_at stability_index",
        (SECOND, EXPECTED_DRIFT),
        where="score_name = 'my_3c'",
    ),
    make_case(
        feed_reports.threshold_sweep,
        "received_at tag_name threshold passing",
        *(
            (FIRST, A, threshold, (threshold <= 520) + (threshold <= 900))
            for threshold in range(0, 1001, 50)
        ),
        where="scored = 2",
    ),
    make_case(
        feed_reports.calibrate_thresholds,
        "tag_name value_count proposed_threshold passing current_threshold",
        *[(A, 3, 940, 1, 500), (B, 1, 2000, 1, 500), (C, 0, None, 0, None)],
        where=f"tag_name IN {A, B, C}",
    ),
    make_case(
        feed_reports.threshold_change_impact,
        "exec_date from_group to_group customers",
        *[
            ("20250306", "g1", None, 1),
            ("20250306", "g1", "g1", 1),
            ("20250307", "g1", "g1", 1),
        ],
    ),
]


@pytest.mark.parametrize(
    ("query", "columns", "where", "rows"), HISTORY_CASES + CATALOGUE_CASES + FEED_CASES
)
def test_report_returns_expected_rows(spark, folder, query, columns, where, rows):
    assert round_rows(
        collect_rows(query(spark, folder).filter(where), *columns).elements()
    ) == round_rows(rows)
