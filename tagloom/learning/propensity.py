"""Predict a customer's propensity to hold a product from their scores alone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.learning.logistic import LogisticModel
from tagloom.learning.profiles import NUM_SCORES, customer_profiles, is_held_out
from tagloom.operators.scoring import is_true_sql

MAIN_CARD_FLAG = "p_cubecard"


def labelled_profiles(feed: DataFrame, flag_col: str = MAIN_CARD_FLAG) -> DataFrame:
    """Build profiles with a `held_out` flag and a `holder` label, true if any of a customer's rows sets `flag_col`."""
    is_holder = F.expr(f"count_if({is_true_sql(flag_col)}) > 0 AS holder")
    return customer_profiles(feed, is_holder).withColumn("held_out", is_held_out())


def fit_propensity(labelled_df: DataFrame) -> LogisticModel:
    """Fit the propensity model, excluding held-out customers."""
    return LogisticModel.fit(
        labelled_df.filter("NOT held_out"), "profile", NUM_SCORES, "holder"
    )


def with_propensity(profiles: DataFrame, model: LogisticModel) -> DataFrame:
    """Replace the `profile` column with the predicted `propensity`."""
    return profiles.withColumn("propensity", model.probability("profile")).drop(
        "profile"
    )
