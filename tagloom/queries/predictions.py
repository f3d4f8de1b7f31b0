"""Machine learning queries. These have no SQL equivalent, so tests compare them against simple baselines."""

from pyspark.sql import DataFrame, SparkSession

from tagloom.plans import training
from tagloom.sources.dataset import Dataset
from tagloom.sources.store import Store


def cluster_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into eight segments by their scores, to complement the manually defined groups."""
    dataset = Dataset(spark, data_dir)
    return training.cluster_customers(Store.scratch(dataset), dataset.feature_feed)


def card_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model of main card ownership on the feed scores, then score every customer to identify likely buyers."""
    dataset = Dataset(spark, data_dir)
    return training.score_card_propensity(Store.scratch(dataset), dataset.feature_feed)


def impute_missing_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the scores that the feed never supplied for a customer, since a missing score produces no tag."""
    dataset = Dataset(spark, data_dir)
    return training.impute_missing_scores(Store.scratch(dataset), dataset.feature_feed)


def score_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag anomalous score combinations to catch upstream errors before they reach a campaign."""
    dataset = Dataset(spark, data_dir)
    return training.find_score_outliers(Store.scratch(dataset), dataset.feature_feed)


def recommend_next_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the five tags each customer is most likely to gain, holding out the last completed day for testing."""
    dataset = Dataset(spark, data_dir)
    return training.backtest_next_tags(
        Store.scratch(dataset), dataset.customer_tags, dataset.run_status
    )


def group_switch_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which assignments will change in the next run, so that long campaigns can target stable members."""
    dataset = Dataset(spark, data_dir)
    return training.score_switch_risk(Store.scratch(dataset), dataset.assignment_log)
