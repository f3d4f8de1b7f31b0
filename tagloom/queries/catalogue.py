"""Reports on how well marketing groups match customers, using the latest completed snapshot unless otherwise noted."""

from pyspark.sql import DataFrame, SparkSession

from tagloom.analytics import audiences, catalogue
from tagloom.operators.group_edits import get_accepted_edits, merge_edits
from tagloom.queries.common import get_latest_customers, stringify_arrays
from tagloom.sources.dataset import Dataset


def _load_customers_and_groups(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    dataset = Dataset(spark, data_dir)
    return get_latest_customers(dataset), dataset.marketing_groups


def top_groups_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's top three groups, with the shared and missing tags."""
    return stringify_arrays(
        catalogue.top_groups(*_load_customers_and_groups(spark, data_dir))
    )


def jaccard_group_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match customers to groups by Jaccard similarity, to avoid bias towards groups with many tags."""
    return catalogue.jaccard_match(*_load_customers_and_groups(spark, data_dir))


def group_contest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each group's outright match wins, ties won and ties lost, to find groups that are outranked by others."""
    return catalogue.match_competition_report(
        *_load_customers_and_groups(spark, data_dir)
    )


def full_and_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each group and tag, count customers with all of the group's tags and those missing only that tag."""
    return catalogue.full_and_near_matches(*_load_customers_and_groups(spark, data_dir))


def unserved_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how well existing groups cover the customers with each tag, to identify candidates for new groups."""
    return catalogue.unserved_tags(*_load_customers_and_groups(spark, data_dir))


def lint_group_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag group tags that cannot match because they are unknown, have no usable rule or have no customers."""
    dataset = Dataset(spark, data_dir)
    return catalogue.lint_group_tags(
        dataset.marketing_groups, dataset.tag_rules, get_latest_customers(dataset)
    )


def group_edit_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers who would be reassigned once the pending uploads are merged."""
    customers, groups = _load_customers_and_groups(spark, data_dir)
    edited_groups = merge_edits(
        groups, get_accepted_edits(Dataset(spark, data_dir).group_uploads, groups)
    )
    return catalogue.edit_impact(customers, groups, edited_groups)


def group_score_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each group's mean member scores with the overall means across all feed days."""
    dataset = Dataset(spark, data_dir)
    return catalogue.score_profiles(
        dataset.feature_feed, dataset.tag_rules, dataset.marketing_groups
    )


def group_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise audience overlap to identify campaigns that target the same customers."""
    return audiences.audience_overlap(*_load_customers_and_groups(spark, data_dir))


def group_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster groups with highly similar audiences, as candidates for consolidation."""
    return audiences.cluster_groups(*_load_customers_and_groups(spark, data_dir))


def greedy_group_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select up to 20 groups to approximate maximum customer coverage."""
    return audiences.greedy_max_coverage(*_load_customers_and_groups(spark, data_dir))
