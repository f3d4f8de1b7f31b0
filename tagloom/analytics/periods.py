"""Sequential indexing of days and runs. Consecutive periods differ by one, regardless of calendar gaps."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagloom.scaling.bounded import (
    broadcast_if_small,
    collect_if_small,
    create_local_df,
)
from tagloom.scaling.ordered import (
    RANGE_BUCKET,
    with_range_buckets,
    with_exclusive_cumsum,
)
from tagloom.scaling.scratch import stored

# Maximum number of periods to index on the driver, which avoids a shuffle.
MAX_LISTED_PERIODS = 10_000


@dataclass(frozen=True)
class Calendar:
    """Lookup table mapping the `count` values of the string column `period` to a zero-based `period_no`."""

    period: str
    table: DataFrame
    count: int

    @classmethod
    def listed(
        cls, spark: SparkSession, period_col: str, periods: Sequence[str]
    ) -> "Calendar":
        """Build a calendar from a list of periods in ascending order."""
        return cls(
            period_col,
            create_local_df(
                spark, enumerate(periods), f"period_no int, {period_col} string"
            ),
            len(periods),
        )

    @classmethod
    def of(cls, df: DataFrame, period_col: str) -> "Calendar":
        """Build a calendar from the distinct non-null periods in a DataFrame, at any cardinality."""
        periods_df = df.select(period_col).dropna().distinct()
        if (
            collected_rows := collect_if_small(periods_df, MAX_LISTED_PERIODS)
        ) is not None:
            return cls.listed(
                df.sparkSession, period_col, sorted(row[0] for row in collected_rows)
            )
        indexed_df = with_exclusive_cumsum(
            with_range_buckets(periods_df, [], [period_col]),
            [],
            F.col(RANGE_BUCKET),
            [period_col],
            "earlier",
            F.lit(1),
        )
        calendar_df = stored(
            indexed_df.selectExpr("CAST(earlier AS int) AS period_no", period_col)
        )
        return cls(period_col, calendar_df, calendar_df.count())

    def numbered(self, df: DataFrame) -> DataFrame:
        """Add `period_no` by joining on the period column, dropping rows whose period is not in the calendar."""
        return df.join(broadcast_if_small(self.table, self.count), self.period)

    def named(self, df: DataFrame) -> DataFrame:
        """Add the period column by joining on `period_no`; the reverse lookup of `numbered`."""
        return df.join(broadcast_if_small(self.table, self.count), "period_no")

    def trend(self, counts_df: DataFrame, key_col: str) -> DataFrame:
        """Zero-fill a sparse `count` per key and period, and add the period-over-period `change`.

        The change is null in the first period. Gaps are filled by exploding each row up to the key's next row.
        """
        window = Window.partitionBy(key_col).orderBy("period_no")
        start = F.when(F.row_number().over(window) == 1, 0).otherwise(
            F.col("period_no")
        )
        end = F.lead("period_no", default=self.count).over(window) - 1
        filled_df = (
            self.numbered(counts_df)
            .select(
                key_col,
                "count",
                F.col("period_no").alias("counted_in"),
                F.sequence(start, end).alias("covered"),
            )
            .withColumn("period_no", F.explode("covered"))
            .selectExpr(
                key_col, "period_no", "IF(period_no = counted_in, count, 0) AS count"
            )
            .withColumn("change", F.col("count") - F.lag("count").over(window))
        )
        return self.named(filled_df).drop("period_no")
