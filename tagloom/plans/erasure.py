"""Erase customers from a store's tables, leaving other customers' history unchanged."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.scaling.bounded import broadcast_if_small, list_periods
from tagloom.scaling.scratch import checkpoint_df
from tagloom.sources.store import Store
from tagloom.sources.table import Table

logger = logging.getLogger(__name__)

CUSTOMER_TABLES = (
    "customer_tags",
    "assignment_log",
    "assignments",
    "current_tags",
    "feature_scores",
    "customer_requests",
)

# Rows adopted from existing files that have no partition value are rewritten into this partition.
_ADOPTED = "adopted"


@dataclass(frozen=True)
class ErasureReport:
    """The `rewritten` partitions of each table, and the `stale` directories that still need to be purged."""

    rewritten: dict[str, list[str]]
    stale: list[str]


def erase_customers(store: Store, customer_ids: DataFrame) -> ErasureReport:
    """Delete all rows from `CUSTOMER_TABLES` whose `cust_uuid` exactly matches one in `customer_ids`.

    `customer_ids` can be of any size. Only the affected day or run partitions are rewritten, in one commit per table.
    All tables therefore stay readable after an interruption, and a rerun either finishes the work or is a no-op.

    Deleted rows are no longer visible to readers of the store, but physically remain in the `stale` directories, and in
    any files a table was adopted from, until the storage owner deletes them.
    """
    customer_ids = checkpoint_df(customer_ids.select("cust_uuid").dropna().distinct())
    customer_ids = broadcast_if_small(customer_ids, customer_ids.count())
    tables = {
        name: table
        for name in CUSTOMER_TABLES
        if (table := getattr(store, name)).exists()
    }
    rewritten = {
        name: _erase_from_table(table, customer_ids) for name, table in tables.items()
    }
    report = ErasureReport(
        rewritten,
        [folder for table in tables.values() for folder in table.superseded_folders()],
    )
    logger.info(
        "Rewrote %s; %d folders of older versions are left to purge.",
        rewritten,
        len(report.stale),
    )
    return report


def find_departed_customers(feed: DataFrame, *tables: DataFrame) -> DataFrame:
    """Return the non-null `cust_uuid`s in `tables` that are missing from the feed, or no rows if it has no ids."""
    presence = feed.selectExpr("identifier_id AS cust_uuid", "true AS present").dropna()
    if not presence.isEmpty():
        for table in tables:
            presence = presence.union(table.selectExpr("cust_uuid", "false").dropna())
    customers = presence.groupBy("cust_uuid").agg(F.bool_or("present").alias("present"))
    return customers.filter("NOT present").select("cust_uuid")


def _erase_from_table(table: Table, customer_ids: DataFrame) -> list[str]:
    df = table.read()
    partition_col = table.partition_by
    if partition_col:
        df = df.fillna(_ADOPTED, [partition_col])
    affected = list_periods(
        df.join(customer_ids, "cust_uuid", "left_semi"), partition_col or F.lit("all")
    )
    if partition_col and affected and _ADOPTED not in affected:
        table.replace_partitions(
            table.read(affected).join(customer_ids, "cust_uuid", "left_anti"), affected
        )
    elif affected:
        table.replace(
            df.join(customer_ids, "cust_uuid", "left_anti").select(*df.columns)
        )
    return affected
