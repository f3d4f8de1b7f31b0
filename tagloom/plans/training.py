"""Training jobs that fit a model, save it for later deliveries, log its holdout metrics and return its predictions."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from tagloom.learning import propensity, switching
from tagloom.learning.imputation import ImputationModel, held_out_rmse
from tagloom.learning.logistic import area_under_roc
from tagloom.learning.next_tags import recommend_tags
from tagloom.learning.outliers import OutlierModel
from tagloom.learning.profiles import customer_profiles, is_held_out
from tagloom.learning.segments import SegmentModel
from tagloom.learning.storage import save_model
from tagloom.operators.snapshots import list_completed_days, filter_by_days
from tagloom.scaling.bounded import create_local_df
from tagloom.sources.store import Store

logger = logging.getLogger(__name__)

_QUALITY_SCHEMA = "model string, measure string, value double"


def model_quality(store: Store) -> DataFrame:
    """Return the holdout metrics from each model's latest training run."""
    return store.table("model_quality", _QUALITY_SCHEMA).read()


def _log_model_metrics(
    store: Store, model_name: str, metrics: Mapping[str, float | None]
) -> None:
    logger.info("Held-out quality of %s: %s", model_name, metrics)
    rows = [(model_name, metric, value) for metric, value in metrics.items()]
    store.table("model_quality", _QUALITY_SCHEMA).append(
        create_local_df(store.spark, rows, _QUALITY_SCHEMA).coalesce(1), model_name
    )


def cluster_customers(
    store: Store, feed: DataFrame, num_segments: int = 8
) -> DataFrame:
    """Fit and save the `segments` model, and return each customer's segment."""
    profiles = customer_profiles(feed)
    model = SegmentModel.fit(profiles, num_segments)
    save_model(store, "segments", model)
    return model.place(profiles)


def find_score_outliers(store: Store, feed: DataFrame) -> DataFrame:
    """Fit and save the `outliers` model, and return each customer's outlier distance."""
    profiles = customer_profiles(feed)
    model = OutlierModel.fit(profiles)
    save_model(store, "outliers", model)
    return model.check(profiles)


def impute_missing_scores(store: Store, feed: DataFrame) -> DataFrame:
    """Fit and save the `imputation` model, log its holdout RMSE for each score, and return its predictions."""
    profiles = customer_profiles(feed)
    model = ImputationModel.fit(profiles)
    save_model(store, "imputation", model)
    rmse_by_score = held_out_rmse(model.predict(profiles.filter(is_held_out())))
    _log_model_metrics(
        store,
        "imputation",
        {f"rmse {score}": rmse for score, rmse in rmse_by_score.items()},
    )
    return model.predict(profiles)


def score_card_propensity(store: Store, feed: DataFrame) -> DataFrame:
    """Fit and save the `card_propensity` model, and return each customer's propensity to hold the main card."""
    labelled = propensity.labelled_profiles(feed)
    model = propensity.fit_propensity(labelled)
    save_model(store, "card_propensity", model)
    scored = propensity.with_propensity(labelled, model)
    _log_model_metrics(
        store,
        "card_propensity",
        {"auc": area_under_roc(scored.filter("held_out"), "propensity", "holder")},
    )
    return scored


def score_switch_risk(store: Store, assignment_log: DataFrame) -> DataFrame:
    """Fit and save the `switch_risk` model and its `switch_rates`, and return a risk score for each assignment."""
    history = switching.switch_history(assignment_log)
    rates_table = store.table("models/switch_rates")
    rates_table.replace(switching.switch_rates(history))
    rates = rates_table.read()
    model = switching.fit_switch_risk(history, rates)
    save_model(store, "switch_risk", model)
    scored = switching.with_switch_risk(history, rates, model)
    _log_model_metrics(
        store,
        "switch_risk",
        {"auc": area_under_roc(scored.filter("held_out"), "risk", "switched")},
    )
    return scored


def backtest_next_tags(
    store: Store, snapshots: DataFrame, run_status: DataFrame
) -> DataFrame:
    """Recommend tags as of the second-to-last completed day, and log hit counts against the last completed day."""
    days = list_completed_days(snapshots, run_status)
    recommendations = recommend_tags(snapshots, days[:-1])
    hits = recommendations.hits(filter_by_days(snapshots, days[-1:]))
    _log_model_metrics(
        store,
        "next_tags",
        {f"hits by {method}": count for method, count in hits.items()},
    )
    return recommendations.ranked()
