"""Tests for reading and writing CSV feed files and group sheets. The malformed lines are synthetic."""

import csv

import pytest
from py4j.protocol import Py4JJavaError

from tagloom import schemas
from tagloom.feed_layout import FEED_COLUMNS
from tagloom.sources import feed_csv, sheets
from tests.awkward_tables import BYTE_ORDER_MARK, csv_line
from tests.builders import MORNING, expected_rows, record, collect_rows

CELLS = [
    '"',
    '""',
    '"a"',
    'a"',
    '","',
    ",",
    "\\",
    'a\\"b',
    " a ",
    " ",
    "\t",
    "#a",
    "null",
    "中文😀",
    "x" * 70_000,
]
LINE_BREAKS = ["a\nb", "a\r\nb", "a\rb", "\n", "\r", '"\n"', "a\n\n#b\n"]


def make_feed_line(**fields):
    return ",".join(fields.get(column, "") for column in FEED_COLUMNS)


def test_validation_reports_first_error_for_each_malformed_line(table):
    expected_errors = {
        make_feed_line(my_3c="-9223372036854775808", my_cvs='"+007"', my_gaming='""'): (
            None,
            None,
        ),
        make_feed_line(identifier_id='"a,""b"""'): (None, None),
        make_feed_line(identifier_id='"' + '""' * 50_000 + '"'): (None, None),
        make_feed_line(identifier_id='a"b', my_3c="x"): ("bad_quotes", None),
        make_feed_line(identifier_id='"a"b'): ("bad_quotes", None),
        '"open': ("bad_quotes", None),
        make_feed_line(my_3c="x") + ",": ("field_count", None),
        "," * 50_000: ("field_count", None),
        make_feed_line(my_cvs="1e3", my_3c="5 "): ("bad_integer", "my_3c"),
        make_feed_line(my_ecshopper="9223372036854775808"): (
            "bad_integer",
            "my_ecshopper",
        ),
        make_feed_line(my_highfreqtrading="５"): ("bad_integer", "my_highfreqtrading"),
    }
    validated_df = feed_csv.validate_lines(
        table("line_text string", *zip(expected_errors))
    )
    assert {
        line: (reason, column) for line, reason, column in validated_df.collect()
    } == expected_errors


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_feed_fields_round_trip_through_file_and_line_readers(
    spark, table, tmp_path, line_end
):
    cells = [*CELLS, None, '"\r', "a,\rb"]
    records = [
        record(cell, my_3c=-5, p_xyzcouponltd=cell, call_nolevel4record=cell)
        for cell in cells
    ]
    lines = [
        BYTE_ORDER_MARK + feed_csv.HEADER,
        *map(csv_line, records),
        "",
        *(csv_line(r, True) for r in records),
    ]
    (tmp_path / "feed.csv").write_bytes(line_end.join(lines).encode())
    lines_df = table(
        schemas.FEED_LINES,
        *(
            ("f", MORNING, line_number, line)
            for line_number, line in enumerate(lines, 1)
        ),
    )

    assert not feed_csv.load_feed_files(spark, str(tmp_path)).malformed
    assert collect_rows(
        feed_csv.read_feature_feed(spark, str(tmp_path))
    ) == expected_rows(*map(tuple, records * 2))
    assert collect_rows(
        feed_csv.parse_feed_lines(lines_df), *FEED_COLUMNS
    ) == expected_rows(*map(tuple, records * 2))


def test_only_the_first_line_of_a_split_file_is_a_header(spark, tmp_path):
    (tmp_path / "headers.csv").write_text(f"{feed_csv.HEADER}\n" * 10)
    (tmp_path / "headless.csv").write_text(f"\n{make_feed_line()}\n")
    (tmp_path / "plain.csv").write_text(f"{make_feed_line()}\n" * 100)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    loaded = feed_csv.load_feed_files(session, str(tmp_path))
    assert (loaded.malformed.total(), loaded.valid.total(), loaded.records.count()) == (
        9 + 1,
        1 + 99,
        1 + 99,
    )
    assert not any(file.endswith(".csv") for file in loaded.records.inputFiles())


def test_large_feed_is_written_as_part_files_with_headers(spark, table, tmp_path):
    lines = ["header", *(make_feed_line(identifier_id=f"c{n}") for n in range(10))]
    lines_df = table(
        schemas.FEED_LINES,
        *(
            ("f", MORNING, line_number, line)
            for line_number, line in enumerate(lines, 1)
        ),
    )
    landing_dir = tmp_path / "landing"
    feed_csv.write_feed_files(
        lines_df.selectExpr("*", "1 AS delivery"),
        str(landing_dir),
        "delivery",
        lines_per_file=4,
    )

    assert len(list(landing_dir.rglob("part-*"))) == 3
    feed_df = feed_csv.read_feature_feed(spark, str(landing_dir))
    assert collect_rows(feed_df, "identifier_id") == expected_rows(
        *((f"c{n}",) for n in range(10))
    )


def test_sheet_cells_round_trip(spark, table, tmp_path):
    rows = [(cell, None, cell, "p", None, cell) for cell in CELLS + LINE_BREAKS] + [
        (None,) * 6
    ] * 2
    sheets.write_sheets(
        table(schemas.GROUP_SHEET, *rows, ("",) * 6), str(tmp_path / "sheets")
    )
    assert collect_rows(
        sheets.read_group_upload(spark, str(tmp_path / "sheets"))
    ) == expected_rows(*rows, (None,) * 6)


def test_spreadsheet_export_is_read_by_column_position(spark, tmp_path):
    row = ("g1", "['A', 'B']", 'say "hi"', "two\nlines", "說明", None)
    with open(tmp_path / "groups.csv", "w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file).writerows([["id", "標籤", "c", "p", "d", "m"], row])
    assert collect_rows(
        sheets.read_group_upload(spark, str(tmp_path / "groups.csv"))
    ) == expected_rows(row)


def test_multiline_cells_are_preserved_for_any_line_terminator(spark, tmp_path):
    rows = [
        (cell, "t", cell, "p", "d", cell) for cell in [*LINE_BREAKS, "\r\n", "plain"]
    ]
    for index, line_end in enumerate(["\n", "\r\n", "\r"]):
        with open(tmp_path / f"{index}.csv", "w", newline="") as file:
            csv.writer(file, lineterminator=line_end).writerows(
                [["two\nlines", *"tcpdm"], *rows]
            )
    assert collect_rows(
        sheets.read_group_upload(spark, str(tmp_path))
    ) == expected_rows(*rows * 3)


@pytest.mark.parametrize("line", ["g1,t,c,p,d", "g1,t,c,p,d,m,extra"])
def test_wrong_sheet_field_count_fails_despite_column_pruning(spark, tmp_path, line):
    (tmp_path / "groups.csv").write_text(f"a,b,c,d,e,f\n{line}\n")
    with pytest.raises(Py4JJavaError, match="MALFORMED"):
        sheets.read_group_upload(spark, str(tmp_path)).select("group_uuid").collect()
