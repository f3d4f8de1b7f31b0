"""End-to-end CLI tests against a store. The email address is synthetic."""

import hashlib
import json

import pytest

from tagloom import schemas
from tagloom.cli import main
from tagloom.sources.feed_csv import HEADER
from tagloom.streaming.customers import LiveGroupSizes
from tests.awkward_tables import csv_line
from tests.builders import (
    expected_rows,
    make_groups_df,
    record,
    collect_rows,
    make_rules_df,
)


def test_cli_workflow_end_to_end(spark, store, tmp_path):
    def run_cli(command):
        return main([*command.format(tmp=tmp_path).split(), "--store", store.folder])

    log_entry = {
        "timestamp": "2025-03-06T00:59:00Z",
        "logName": "projects/demo/logs/data_access",
        "resource": {"type": "gcs_bucket", "labels": {"bucket_name": "group-sheets"}},
        "protoPayload": {
            "methodName": "storage.objects.create",
            "resourceName": "projects/_/buckets/group-sheets/objects/g.csv",
            "authenticationInfo": {"principalEmail": "ann@example.com"},
        },
    }
    make_groups_df(spark, g=["MY_CVS"]).write.parquet(
        str(tmp_path / "marketing_groups.parquet")
    )
    make_rules_df(spark, MY_3C=500).write.parquet(str(tmp_path / "rules"))
    (tmp_path / "feed.csv").write_text(
        f"{HEADER}\n{csv_line(record('c', my_3c=500))}\n"
    )
    (tmp_path / "g.csv").write_text(
        "id,tags,compliance,prompt,description,copy\ng,['MY_3C'],,,,\n"
    )
    (tmp_path / "log.json").write_text(json.dumps(log_entry))

    assert run_cli("init --data {tmp}") == 0
    assert run_cli("rematch") == 1
    assert (
        run_cli(
            "daily --csv {tmp}/feed.csv --rules {tmp}/rules --run-time 2025-03-06T06:00+08:00"
        )
        == 0
    )
    sheet_args = "--sheet {tmp}/g.csv --object-name g.csv --access-log {tmp}/log.json"
    assert run_cli(f"sync-groups {sheet_args} --run-time 2025-03-06T09:00+08:00") == 0
    assert run_cli("rematch --run-time 2025-03-06T10:00+08:00") == 0
    assert run_cli("refresh-copy --stand-in --groups g --template {{tags}}") == 0
    assert run_cli("show assignment_log --output {tmp}/copy") == 0

    log_df = spark.read.parquet(str(tmp_path / "copy"))
    assert collect_rows(log_df, "create_datetime", "group_uuid") == expected_rows(
        ("202503060600", ""), ("202503061000", "g")
    )
    assert collect_rows(
        store.group_change_log.read(), "executor", "new_value"
    ) == expected_rows(("ann@example.com", "MY_3C"))
    assert (
        store.marketing_groups.read().first().marketing_copy
        == hashlib.md5(b"MY_3C").hexdigest()
    )

    for _ in range(2):
        assert (
            run_cli(f"sync-groups {sheet_args}")
            == run_cli("daily --csv {tmp}/feed.csv --rules {tmp}/rules")
            == 0
        )
    assert (
        store.upload_reports.read().count() == store.assignment_log.read().count() == 2
    )

    assert (
        run_cli(
            "process --landing {tmp}/landing --rules {tmp}/rules --access-log {tmp}/log.json"
        )
        == 0
    )
    assert run_cli("answer-requests --stand-in") == 0
    infer_command = f"batch-infer --stand-in --requests {store.customer_requests.path} --output {store.path('again')}"
    assert main(infer_command.split()) == 0
    assert (
        collect_rows(store.table("again").read())
        == collect_rows(store.table("customer_responses").read())
        != {}
    )
    assert run_cli("erase --ids {tmp}/copy") == 0
    assert (
        store.assignment_log.read().isEmpty()
        and store.customer_requests.read().isEmpty()
    )


def test_stream_processes_new_files_on_each_run(store, table, tmp_path):
    for customers in ("ab", "bc"):
        log_df = table(
            schemas.ASSIGNMENT_LOG,
            *(("202503060600", customer, [], "g", []) for customer in customers),
        )
        log_df.write.mode("append").parquet(str(tmp_path / "assignment_log.parquet"))
        assert (
            main(
                [
                    "follow",
                    "group-sizes",
                    "--store",
                    store.folder,
                    "--data",
                    str(tmp_path),
                ]
            )
            == 0
        )
    assert collect_rows(LiveGroupSizes(store).read()) == expected_rows(
        ("202503060600", "g", 3)
    )


def test_queries_are_listed_and_run_by_name(sample, capsys):
    assert (
        main(["list"])
        == main(["query", "run_completeness", "--data", sample.folder])
        == 0
    )
    stdout = capsys.readouterr().out
    assert (
        "daily_segmentation: Run the daily job" in stdout and "snapshot_rows" in stdout
    )


@pytest.mark.parametrize(
    "arguments",
    ["rematch --store s --run-time 2025-03-06T10:00", "refresh-copy --store s"],
)
def test_naive_run_time_or_missing_model_is_usage_error(arguments):
    with pytest.raises(SystemExit):
        main(arguments.split())
