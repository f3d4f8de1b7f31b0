"""Read and write the customer feed as CSV: one header line, then one 74-field record per line.

Spark's CSV reader silently repairs stray quotes and drops blank lines, so lines are validated against a strict grammar
before they are parsed.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom import schemas
from tagloom.feed_layout import FEED_COLUMNS, SCORE_COLUMNS
from tagloom.scaling.scratch import stored

HEADER = ",".join(column.upper() for column in FEED_COLUMNS)
LINES_PER_FILE = 1_000_000

_CSV_OPTIONS = {"escape": '"', "mode": "FAILFAST", "columnPruning": "false"}

# Possessive quantifiers keep matching linear and avoid stack overflows for fields of any length.
_QUOTED_FIELD_PATTERN = r'(?:"[^"]*+")++'
_FIELD_PATTERN = rf'(?>{_QUOTED_FIELD_PATTERN}|[^",]*+)'
_SHORT_INTEGER_PATTERN = r"(?:[+-]?[0-9]{1,18})?+"
_VALID_QUOTING_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_FAST_PATH_RECORD_PATTERN = (
    r"\A"
    + ",".join(
        _SHORT_INTEGER_PATTERN if name in SCORE_COLUMNS else _FIELD_PATTERN
        for name in FEED_COLUMNS
    )
    + r"\z"
)
_SCORE_POSITIONS = [
    position for position, name in enumerate(FEED_COLUMNS) if name in SCORE_COLUMNS
]


def validate_lines(lines: DataFrame) -> DataFrame:
    """Validate `line_text` and add `reason` and `bad_column` columns, both null for a valid record.

    The reason is the first failed check among 'bad_quotes', 'field_count' and 'bad_integer'. Only lines that do not
    match the fast-path regex are split into fields.
    """
    line = F.col("line_text")
    fields = F.when(
        line.rlike(_VALID_QUOTING_PATTERN),
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")),
    )
    field_checks = F.when(
        ~line.rlike(_FAST_PATH_RECORD_PATTERN),
        F.struct(F.transform(fields, _is_invalid_integer).alias("bad")),
    )
    invalid_flags = F.col("_suspect.bad")
    first_invalid_pos = F.array_position(invalid_flags, True).cast("int")
    reason = (
        F.when(F.col("_suspect").isNull(), None)
        .when(invalid_flags.isNull(), "bad_quotes")
        .when(F.size(invalid_flags) != len(FEED_COLUMNS), "field_count")
        .when(first_invalid_pos > 0, "bad_integer")
    )
    bad_column = F.when(
        F.col("reason") == "bad_integer",
        F.split_part(F.lit(HEADER.lower()), F.lit(","), first_invalid_pos),
    )
    # explode() blocks predicate pushdown, so a downstream filter on `reason` does not re-evaluate the regexes.
    checked_df = lines.withColumn("_suspect", F.explode(F.array(field_checks)))
    return (
        checked_df.withColumn("reason", reason)
        .withColumn("bad_column", bad_column)
        .drop("_suspect")
    )


def _is_invalid_integer(field: Column, position: Column) -> Column:
    digits = F.regexp_extract(field, r'\A("?)([+-]?[0-9]++)\1\z', 2)
    return (
        position.isin(_SCORE_POSITIONS)
        & ~field.isin("", '""')
        & digits.try_cast("bigint").isNull()
    )


def _filter_data_lines(feed_lines: DataFrame) -> DataFrame:
    return feed_lines.filter("line_no != 1 AND line_text != ''")


def find_malformed_lines(feed_lines: DataFrame) -> DataFrame:
    """Return the invalid rows of a `feed_lines` table with their failure reason, ignoring headers and empty lines."""
    return validate_lines(_filter_data_lines(feed_lines)).filter("reason IS NOT NULL")


def parse_feed_lines(feed_lines: DataFrame) -> DataFrame:
    """Parse the valid rows of a `feed_lines` table into source metadata and 74 fields. Empty fields are null."""
    valid_df = validate_lines(_filter_data_lines(feed_lines)).filter("reason IS NULL")
    return valid_df.withColumn("record", _parse_record()).select(
        "file_name", "received_at", "line_no", "record.*"
    )


def _parse_record() -> Column:
    return F.from_csv("line_text", schemas.FEED_FILE, _CSV_OPTIONS)


class MalformedFeed(ValueError):
    """Raised when a feed file contains a line that is not a valid record."""


@dataclass(frozen=True)
class LoadedFeed:
    """The valid `records` loaded from feed files, with `valid` and `malformed` line counts per folder."""

    records: DataFrame
    valid: Counter
    malformed: Counter


def load_feed_files(
    spark: SparkSession,
    paths: str | Sequence[str],
    base_path: str | None = None,
    by: str | None = None,
) -> LoadedFeed:
    """Validate and parse feed files in a single scan, staging the result as Parquet.

    Lines end with LF or CRLF. The first line of each file is its header, which counts as malformed only if blank.
    If `by` is set, records and counts are labelled with the value of their partition folder `<by>=<value>` under
    `base_path`.
    """
    reader = spark.read.options(**({"basePath": base_path} if base_path else {}))
    lines = reader.text(
        paths if isinstance(paths, str) else list(paths), lineSep="\n"
    ).select(
        (F.col(by) if by else F.lit(0)).alias("folder"),
        F.expr(
            "IF(_metadata.file_block_start = 0, _metadata.file_path, NULL) AS starts_file"
        ),
        F.monotonically_increasing_id().alias("place"),
        F.expr(
            r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text"
        ),
    )
    checked_df = validate_lines(lines).withColumn("valid", F.col("reason").isNull())
    result_cols = {
        "blank": F.col("line_text").rlike(r"\A[\x00-\x20]*+\z"),
        "malformed": F.expr("NOT valid AND line_text != ''"),
        "record": F.when(F.col("valid"), _parse_record()),
    }
    staged_df = stored(
        checked_df.withColumns(result_cols).drop("line_text", "reason", "bad_column")
    )

    block_stats = staged_df.groupBy("folder", "starts_file").agg(
        F.count_if("valid"),
        F.count_if("malformed"),
        F.min(F.struct("place", "valid", "malformed", "blank")),
    )
    valid_counts = Counter()
    malformed_counts = Counter()
    header_ids = []
    for (
        folder,
        starts_file,
        num_valid,
        num_malformed,
        first_line,
    ) in block_stats.collect():
        valid_counts[folder] += num_valid
        malformed_counts[folder] += num_malformed
        if starts_file:
            valid_counts[folder] -= first_line.valid
            malformed_counts[folder] += first_line.blank - first_line.malformed
            header_ids += [first_line.place] * first_line.valid
    valid_df = staged_df.filter(F.col("valid") & ~F.col("place").isin(header_ids))
    return LoadedFeed(
        valid_df.select("record.*", *([F.col("folder").alias(by)] if by else [])),
        +valid_counts,
        +malformed_counts,
    )


def read_feature_feed(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read feed files by column position, skipping headers. Empty fields are null. Raises on any malformed line."""
    loaded = load_feed_files(spark, paths)
    if loaded.malformed:
        raise MalformedFeed(
            f"{paths} holds {loaded.malformed.total()} malformed lines."
        )
    return loaded.records


def write_feed_files(
    feed_lines: DataFrame,
    path: str,
    partition_col: str,
    lines_per_file: int = LINES_PER_FILE,
) -> None:
    """Write a `feed_lines` table as CSV files under a new `path`, partitioned by `partition_col`.

    Large files are split into chunks so that no task writes a whole delivery. Each starts with the standard header.
    """
    chunk_id = F.concat(
        F.lit("p"),
        F.md5("file_name"),
        F.lit("-"),
        F.expr(f"line_no DIV {lines_per_file}").cast("string"),
    )
    lines = feed_lines.select(
        partition_col, chunk_id.alias("piece"), "line_no", "line_text"
    )
    headers = (
        lines.select(partition_col, "piece")
        .distinct()
        .withColumn("line_text", F.lit(HEADER))
    )
    (
        lines.filter("line_no != 1")
        .unionByName(headers, allowMissingColumns=True)
        .repartition(partition_col, "piece")
        .sortWithinPartitions(
            partition_col, "piece", F.col("line_no").asc_nulls_first()
        )
        .drop("line_no")
        .write.partitionBy(partition_col, "piece")
        .text(path)
    )
