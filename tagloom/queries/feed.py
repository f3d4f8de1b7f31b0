"""Queries that parse raw feed lines and derive scores and tags."""

from pyspark.sql import DataFrame, SparkSession

from tagloom.feed_layout import FEATURES, ID_COLUMN, FieldKind
from tagloom.operators import scoring, tagging
from tagloom.plans import landing, upkeep
from tagloom.queries.common import stringify_arrays
from tagloom.sources import feed_csv
from tagloom.sources.dataset import Dataset
from tagloom.sources.store import Store


def _get_feature_columns(kind: FieldKind) -> dict[str, tuple[str, ...]]:
    return {
        feature.column: feature.values for feature in FEATURES if feature.kind is kind
    }


def _load_feed_columns(
    spark: SparkSession, data_dir: str, kind: FieldKind
) -> DataFrame:
    return Dataset(spark, data_dir).feature_feed.select(
        "received_at", ID_COLUMN, *_get_feature_columns(kind)
    )


def read_feature_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid raw feed lines into the 74 typed fields."""
    return feed_csv.parse_feed_lines(Dataset(spark, data_dir).feed_lines)


def quarantine_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed feed lines with a rejection reason so the sender can fix the delivery."""
    dataset = Dataset(spark, data_dir)
    return landing.quarantine_lines(Store.scratch(dataset), dataset.feed_lines)


def encode_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the 34 flags in each feed row as scores."""
    return scoring.encode_flags(
        _load_feed_columns(spark, data_dir, FieldKind.FLAG),
        _get_feature_columns(FieldKind.FLAG),
    )


def encode_negated_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the two card flags in each feed row as scores for not holding that card."""
    return scoring.encode_negated_flags(
        _load_feed_columns(spark, data_dir, FieldKind.NEGATED_FLAG),
        _get_feature_columns(FieldKind.NEGATED_FLAG),
    )


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the age and VIP categories in each feed row as scores."""
    return scoring.encode_categories(
        _load_feed_columns(spark, data_dir, FieldKind.CATEGORY),
        _get_feature_columns(FieldKind.CATEGORY),
    )


def encode_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the presence of a coupon in each feed row as a score."""
    return scoring.encode_presence(
        _load_feed_columns(spark, data_dir, FieldKind.PRESENCE),
        _get_feature_columns(FieldKind.PRESENCE),
    )


def score_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 67 tag scores for each feed row."""
    return scoring.score_features(
        Dataset(spark, data_dir).feature_feed, keep=["received_at"]
    )


def unpivot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the feed's tag scores into one row per non-null score."""
    return tagging.unpivot_scores(score_features(spark, data_dir))


def apply_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each score that meets an enabled rule, with its threshold, to explain why a tag was assigned."""
    dataset = Dataset(spark, data_dir)
    return tagging.find_threshold_hits(
        dataset.feature_feed, dataset.tag_rules, keep=["received_at"]
    )


def collect_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a customer tag snapshot for each feed day, with the threshold hit count per tag."""
    dataset = Dataset(spark, data_dir)
    snapshots_df = upkeep.store_tag_hits(
        Store.scratch(dataset), dataset.feature_feed, dataset.tag_rules
    )
    return stringify_arrays(
        snapshots_df.withColumn(
            "tag_counts", snapshots_df.tag_counts.cast("array<string>")
        )
    )
