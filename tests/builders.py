"""Test data builders and pure-Python reference implementations of rules shared by several tests."""

from collections import Counter
from datetime import UTC, datetime, timedelta
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tagloom import schemas
from tagloom.feed_layout import FEED_COLUMNS
from tagloom.functions.text import WHITE_SPACE
from tagloom.scaling.bounded import create_local_df

CUSTOMERS_SCHEMA = "cust_uuid string, tags array<string>"

# 06:00 on 6 March in Taipei.
MORNING = datetime(2025, 3, 5, 22, tzinfo=UTC)
HOUR, DAY = timedelta(hours=1), timedelta(days=1)


def record(customer_id: str | None, **fields) -> list:
    """Build a 74-field feed record; unspecified fields are null."""
    return [customer_id, *(fields.get(column) for column in list(FEED_COLUMNS)[1:])]


def make_feed_df(
    spark: SparkSession, deliveries: dict[datetime, list[list]]
) -> DataFrame:
    rows = [
        (*fields, delivered_at)
        for delivered_at, records in deliveries.items()
        for fields in records
    ]
    return create_local_df(spark, rows, schemas.FEATURE_FEED)


def make_rules_df(spark: SparkSession, **thresholds: int) -> DataFrame:
    return create_local_df(
        spark,
        [(tag, threshold, True) for tag, threshold in thresholds.items()],
        schemas.TAG_RULES,
    )


def make_groups_df(spark: SparkSession, **tags: list | None) -> DataFrame:
    rows = [
        (group, group_tags, "rule", f"topic {group}", "about", f"old {group}")
        for group, group_tags in tags.items()
    ]
    return create_local_df(spark, rows, schemas.MARKETING_GROUPS)


def collect_rows(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples, converting list values to tuples."""
    rows = (df.select(*columns) if columns else df).toArrow().to_pylist()
    return Counter(
        tuple(
            tuple(value) if isinstance(value, list) else value for value in row.values()
        )
        for row in rows
    )


def expected_rows(*rows: tuple) -> Counter:
    return Counter(rows)


def normalize_tag_set(tags: list | None) -> frozenset[str]:
    return frozenset(
        tag.strip(WHITE_SPACE) for tag in tags or [] if tag is not None
    ) - {""}


def random_tag_lists(
    seed: int, count: int, id_prefix: str, tags: int = 9, longest: int = 7
) -> dict[str, list | None]:
    """Generate tag lists keyed by id, including padded, duplicate, null and blank tags.

    The distribution is skewed toward low-numbered tags, and about a third of the lists are identical.
    """
    random = Random(seed)
    tag_pool = [
        *(f"T{n}" for n in range(tags)),
        " T1",
        "T2\N{IDEOGRAPHIC SPACE}",
        "t1",
        "",
        None,
    ]
    weights = [1 / (2 + rank) for rank in range(len(tag_pool))]
    tag_lists = [
        random.choices(tag_pool, weights, k=random.randint(0, longest))
        for _ in range(count)
    ]
    tag_lists = [
        None,
        *(
            ["T0", "T1", "T3"] if random.random() < 1 / 3 else tag_list
            for tag_list in tag_lists[1:]
        ),
    ]
    return {f"{id_prefix}{i}": tag_list for i, tag_list in enumerate(tag_lists)}
