"""Campaign preparation queries for customers in the latest completed snapshot."""

from pyspark.sql import DataFrame, SparkSession

from tagloom.analytics import capacity, itemsets, lookalikes
from tagloom.operators import campaigns
from tagloom.operators.matching import assign_groups
from tagloom.operators.snapshots import get_latest_completed_day, filter_by_days
from tagloom.plans import exports
from tagloom.queries.common import get_latest_customers, stringify_arrays
from tagloom.scaling.bounded import create_local_df
from tagloom.sources.dataset import Dataset
from tagloom.sources.store import Store


def campaign_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each group's contactable customers and marketing copy to CSV, and return the exported rows."""
    dataset = Dataset(spark, data_dir)
    day = get_latest_completed_day(dataset.run_status)
    if day is None:
        return create_local_df(spark, [], exports.EXPORT_SCHEMA)
    store = Store.scratch(dataset)
    exports.export_campaign(
        store,
        filter_by_days(dataset.customer_tags, [day]),
        dataset.marketing_groups,
        day,
    )
    return exports.read_campaign(store, day)


def assignment_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the assignment inserts, updates and deletes between the previous and latest day for downstream sync."""
    dataset = Dataset(spark, data_dir)
    store = Store.scratch(dataset)
    return exports.export_assignment_delta(
        store, dataset.customer_tags, dataset.run_status, dataset.marketing_groups
    )


def control_group_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out a pseudo-random 10% of each group as a control for measuring campaign lift."""
    dataset = Dataset(spark, data_dir)
    assignments = assign_groups(
        get_latest_customers(dataset).filter("cust_uuid IS NOT NULL"),
        dataset.marketing_groups,
    )
    return campaigns.split_control_group(assignments.filter("tag_overlap > 0"))


def capacity_limited_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to groups capped at 2% of all customers, sending any overflow to their next-best groups."""
    dataset = Dataset(spark, data_dir)
    return capacity.assign_with_capacity(
        get_latest_customers(dataset), dataset.marketing_groups
    )


def similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each customer's top five lookalikes by tag similarity, for expanding a seed audience."""
    return lookalikes.similar_customers(get_latest_customers(Dataset(spark, data_dir)))


def frequent_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent tag itemsets with at least 2% support, as candidates for new groups."""
    frequent_itemsets = itemsets.frequent_tag_sets(
        get_latest_customers(Dataset(spark, data_dir))
    ).sets
    return stringify_arrays(
        frequent_itemsets.selectExpr(
            "tags", "CAST(size(tags) AS bigint) AS tag_count", "holders"
        )
    )


def tag_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine tag association rules with at least 75% confidence, for cross-selling."""
    return stringify_arrays(
        itemsets.frequent_tag_sets(
            get_latest_customers(Dataset(spark, data_dir))
        ).rules()
    )
