"""Read and write group sheets and campaign exports: UTF-8 CSV files with a header and free-text cells."""

import re
from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tagloom import schemas
from tagloom.scaling.bounded import create_local_df
from tagloom.sources.files import Folder

_HEADER_BYTES = 1 << 16

# Embedded quotes are escaped by doubling, as in spreadsheet exports. Leading and trailing whitespace is significant.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_sheets(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write a DataFrame as CSV files to a folder that must not exist yet. Nulls are written as empty fields."""
    df.write.options(**_CSV_OPTIONS).save(path, format="csv", partitionBy=partition_by)


def read_sheets(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all files under `path`, mapping fields to the schema by position. Empty fields are null.

    A record with the wrong number of fields fails the read, regardless of which columns are selected. Multiline cells
    make the files non-splittable, so large inputs should be spread over many files.
    """
    folder = Folder(spark, path)
    paths_by_line_sep = defaultdict(list)
    if not folder.exists():
        raise FileNotFoundError(f"There is no sheet at {path}.")
    # Infer the line separator from each header: the parser's auto-detection would also rewrite it inside cells.
    for file in folder.files():
        sep_match = re.search(
            rb"\r\n?|\n",
            re.sub(rb'"[^"]*"', b"", folder.read_start(file, _HEADER_BYTES)),
        )
        paths_by_line_sep[sep_match[0].decode() if sep_match else "\n"].append(
            re.sub(r"[][{}*?\\]", r"\\\g<0>", file.path)
        )
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST", columnPruning=False
    )
    sheets = [
        reader.csv(paths, lineSep=line_sep)
        for line_sep, paths in paths_by_line_sep.items()
    ]
    return (
        reduce(DataFrame.union, sheets)
        if sheets
        else create_local_df(spark, [], schema)
    )


def read_group_upload(spark: SparkSession, path: str) -> DataFrame:
    """Read edited group sheets as six string columns, leaving `tags` as an unparsed list literal."""
    return read_sheets(spark, path, schemas.GROUP_SHEET)
