"""Tests for stored tables: overwrites, appends and atomicity of failed writes."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tagloom.sources.files import Folder
from tests.builders import expected_rows, collect_rows

DATED_SCHEMA = "day string, n bigint"


def test_table_can_be_repeatedly_overwritten_from_itself(store, table):
    numbers_table = store.table("numbers")
    numbers_table.replace(table("n bigint", (1,)))
    first_version_df = numbers_table.read()
    for version in range(2, 7):
        numbers_table.replace(numbers_table.read().selectExpr("n * 2 AS n"))
        assert numbers_table.version() == version
    assert collect_rows(numbers_table.read()) == expected_rows((32,))
    assert collect_rows(first_version_df) == expected_rows((1,))
    assert len(numbers_table.superseded_folders()) == 5


def test_replace_partitions_overwrites_or_empties_only_listed_partitions(store, table):
    dated_table = store.table("dated", DATED_SCHEMA, "day")
    dated_table.replace_partitions(
        table(DATED_SCHEMA, ("20250101", 1), ("20250102", 2), ("20250103", 3))
    )
    dated_table.replace_partitions(
        table(DATED_SCHEMA, ("20250102", 20)), ["20250102", "20250103"]
    )
    assert collect_rows(dated_table.read()) == expected_rows(
        ("20250101", 1), ("20250102", 20)
    )
    assert dated_table.parts() == ["20250101", "20250102", "20250103"]
    assert all(
        "day=20250102" in file for file in dated_table.read(["20250102"]).inputFiles()
    )


def test_special_partition_values_round_trip_without_explicit_schema(store, table):
    rows = [("", 1), ("007", 2), ("a/b=c%41 *", 3), ("{x,y}[z]", 4), ("日", 5)]
    store.table("dated", DATED_SCHEMA, "day").replace_partitions(
        table(DATED_SCHEMA, *rows)
    )
    assert collect_rows(store.table("dated").read()) == expected_rows(*rows)
    assert collect_rows(store.table("dated").read(["", "日"])) == expected_rows(
        rows[0], rows[-1]
    )


def test_failed_write_or_validation_preserves_rows_and_metadata(store, table):
    def fail_validation(written_df):
        raise ValueError(f"{written_df.count()} rows are too few")

    numbers_table = store.table("numbers")
    numbers_table.replace(table("n bigint", (1,)), notes={"step": 1})
    with pytest.raises(PySparkException):
        numbers_table.replace(
            numbers_table.read().selectExpr("CAST(raise_error('stop') AS bigint) AS n"),
            notes={"step": 2},
        )
    with pytest.raises(ValueError, match="0 rows"):
        numbers_table.replace(
            table("n bigint"), notes={"step": 2}, check=fail_validation
        )
    assert (collect_rows(numbers_table.read()), numbers_table.notes()) == (
        expected_rows((1,)),
        {"step": 1},
    )


def test_append_with_existing_label_replaces_only_that_part(store, table):
    log_table = store.table("log", "n bigint")
    assert log_table.read().isEmpty()
    for label, number in [("a", 1), ("b", 2), ("b", 3), (None, 4)]:
        log_table.append(table("n bigint", (number,)), label)
    assert collect_rows(log_table.read()) == expected_rows((1,), (3,), (4,))


def test_partition_overwrite_does_not_modify_external_source_files(
    spark, store, table, tmp_path
):
    source_path = str(tmp_path / "source")
    table(DATED_SCHEMA, ("1", 1), ("2", 2)).write.parquet(source_path)
    source_files = sorted(Path(source_path).iterdir())
    dated_table = store.table("dated", DATED_SCHEMA, "day")
    dated_table.adopt(source_path)
    dated_table.replace_partitions(table(DATED_SCHEMA, ("2", 20)))

    assert collect_rows(dated_table.read()) == expected_rows(("1", 1), ("2", 20))
    assert collect_rows(dated_table.read(["1"])) == expected_rows(("1", 1))
    assert sorted(Path(source_path).iterdir()) == source_files
    with pytest.raises(FileExistsError):
        dated_table.adopt(source_path)


def test_write_fails_when_concurrent_writer_commits_first(store, table):
    def commit_concurrent_write(written_df):
        store.table("numbers").replace(table("n bigint", (2,)))

    with pytest.raises(FileExistsError):
        store.table("numbers").replace(
            table("n bigint", (1,)), check=commit_concurrent_write
        )
    assert collect_rows(store.table("numbers").read()) == expected_rows((2,))


def test_reading_missing_table_without_schema_raises(spark, store):
    with pytest.raises(FileNotFoundError):
        store.marketing_groups.read()
    assert not Folder(spark, store.folder).exists()
