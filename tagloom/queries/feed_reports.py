"""Feed data quality and threshold tuning reports."""

from pyspark.sql import DataFrame, SparkSession

from tagloom.analytics import feed_quality, thresholds
from tagloom.sources.dataset import Dataset


def profile_feed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, distinct and invalid values per column and delivery to detect outages."""
    return feed_quality.profile_columns(Dataset(spark, data_dir).feature_feed)


def conflicting_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate IDs within each delivery and the columns in which their rows conflict."""
    return feed_quality.find_conflicting_rows(Dataset(spark, data_dir).feature_feed)


def score_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each score that changed since the customer's previous delivery."""
    return feed_quality.score_changes(Dataset(spark, data_dir).feature_feed)


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each score's distribution drift between deliveries, which changes who is tagged at fixed thresholds."""
    return feed_quality.score_drift(Dataset(spark, data_dir).feature_feed)


def frequent_feed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect placeholder and abnormally frequent IDs by their share of feed rows."""
    return feed_quality.find_frequent_ids(Dataset(spark, data_dir).feature_feed)


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate six percentiles per score and delivery as a daily reference for threshold tuning."""
    return thresholds.score_quantiles(Dataset(spark, data_dir).feature_feed)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers each score would tag at thresholds from 0 to 1000, in steps of 50."""
    return thresholds.threshold_sweep(Dataset(spark, data_dir).feature_feed)


def calibrate_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a threshold for each score that tags the top decile."""
    dataset = Dataset(spark, data_dir)
    return thresholds.calibrate_thresholds(dataset.feature_feed, dataset.tag_rules)


def threshold_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers who would change groups if every numeric threshold increased by 50."""
    dataset = Dataset(spark, data_dir)
    return thresholds.threshold_change_impact(
        dataset.feature_feed, dataset.tag_rules, dataset.marketing_groups
    )
