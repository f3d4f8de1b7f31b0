"""Validate each model against a NumPy reference implementation or a simple baseline on held-out customers."""

import hashlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tagloom.feed_layout import SCORE_COLUMNS
from tagloom.learning import propensity
from tagloom.learning.imputation import ImputationModel
from tagloom.learning.logistic import LogisticModel
from tagloom.learning.next_tags import tag_history
from tagloom.learning.outliers import OutlierModel
from tagloom.learning.profiles import customer_profiles, is_held_out
from tagloom.learning.segments import SegmentModel
from tagloom.learning.storage import load_model
from tagloom.operators.snapshots import list_completed_days, filter_by_days
from tagloom.plans import training
from tagloom.queries import predictions
from tests.builders import normalize_tag_set, collect_rows


def compute_reference_profiles(data):
    feed = pd.read_parquet(data.path("feature_feed")).set_index("identifier_id")[
        list(SCORE_COLUMNS)
    ]
    return feed.where((feed >= 0) & (feed <= 1000)).groupby(level=0).mean()


def impute_means(profiles):
    return profiles.fillna(profiles.mean()).fillna(0)


def held_out(customer_ids):
    return np.array(
        [
            hashlib.md5(cust_uuid.encode()).hexdigest()[0] in "0123"
            for cust_uuid in customer_ids
        ]
    )


def to_pandas_by_customer(df):
    return df.toArrow().to_pandas().set_index("cust_uuid").sort_index()


def auc(scores, labels):
    labels = np.asarray(labels, dtype=bool)
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def quality(store):
    return {row.measure: row.value for row in training.model_quality(store).collect()}


def squared_distances(points, centroids):
    return ((points[:, None, :] - centroids[None]) ** 2).sum(axis=2)


def compute_reference_k_means_cost(points, seed):
    centroids = np.random.default_rng(seed).choice(points, 8, replace=False)
    for _ in range(40):
        centroids = (
            pd.DataFrame(points)
            .groupby(squared_distances(points, centroids).argmin(axis=1))
            .mean()
            .to_numpy()
        )
    return squared_distances(points, centroids).min(axis=1).sum()


def test_clustering_converges_near_reference_k_means_cost_and_is_deterministic(
    store, large
):
    actual = to_pandas_by_customer(
        training.cluster_customers(store, large.feature_feed)
    )
    profiles = impute_means(compute_reference_profiles(large))
    points = profiles.to_numpy()
    distances = squared_distances(
        points, profiles.groupby(actual.segment).mean().to_numpy()
    )

    assert sorted(set(actual.segment)) == list(range(8))
    np.testing.assert_allclose(
        actual.squared_distance, distances[np.arange(len(points)), actual.segment]
    )
    assert (distances.argmin(axis=1) == actual.segment).mean() >= 0.98
    assert actual.squared_distance.sum() <= 1.1 * min(
        compute_reference_k_means_cost(points, seed) for seed in range(10)
    )

    repartitioned_df = customer_profiles(large.feature_feed).repartition(3)
    for model in (
        SegmentModel.fit(repartitioned_df),
        load_model(store, "segments", SegmentModel),
    ):
        assert to_pandas_by_customer(model.place(repartitioned_df)).segment.equals(
            actual.segment
        )


def test_clustering_detects_small_distant_clusters_in_large_dataset(spark):
    scores_sql = ", ".join(
        f"IF(id < 42 AND id % 7 = {n % 7}, 1000D, pmod(xxhash64(id, {n}), 5))"
        for n in range(28)
    )
    profiles = spark.range(60_000).selectExpr(
        "string(id) AS cust_uuid", f"array({scores_sql}) AS profile"
    )
    cluster_sizes = collect_rows(SegmentModel.fit(profiles).place(profiles), "segment")
    assert sorted(cluster_sizes.values()) == [6] * 7 + [60_000 - 42]


@pytest.mark.parametrize("data", ["medium", "awkward"])
def test_outlier_distances_match_numpy_even_with_singular_covariance(
    request, store, data
):
    data = request.getfixturevalue(data)
    actual = to_pandas_by_customer(
        training.find_score_outliers(store, data.feature_feed)
    )
    profiles = compute_reference_profiles(data)
    centred = (profiles - profiles.mean()).fillna(0).to_numpy()
    covariance = centred.T @ centred / len(centred)
    expected = (centred @ np.linalg.pinv(covariance, rcond=1e-12) * centred).sum(axis=1)

    np.testing.assert_allclose(actual.squared_distance, expected, rtol=1e-6)
    assert list(actual.outlier) == list(expected > 56.89)
    np.testing.assert_allclose(
        load_model(store, "outliers", OutlierModel).covariance, covariance, atol=1e-6
    )


def test_imputation_is_as_accurate_as_per_score_regression(store, medium):
    actual = to_pandas_by_customer(
        training.impute_missing_scores(store, medium.feature_feed)
    )
    profiles = compute_reference_profiles(medium)
    is_test = held_out(profiles.index)
    features = profiles.fillna(profiles[~is_test].mean()).assign(constant=1)
    residuals = []
    for score in SCORE_COLUMNS:
        predictors = features.drop(columns=score)
        is_observed = profiles[score].notna()
        weights = np.linalg.lstsq(
            predictors[is_observed & ~is_test], profiles[score][is_observed & ~is_test]
        )[0]
        residuals += list(
            predictors[is_observed & is_test] @ weights
            - profiles[score][is_observed & is_test]
        )
    squared_errors = (actual.predicted - actual.observed) ** 2

    assert (
        len(actual)
        == is_test.sum() * len(SCORE_COLUMNS) + profiles[~is_test].isna().sum().sum()
    )
    assert actual.predicted.between(0, 1000).all()
    assert squared_errors.mean() ** 0.5 <= 1.02 * np.mean(np.square(residuals)) ** 0.5
    assert quality(store)["rmse my_3c"] == pytest.approx(
        squared_errors[actual.score_name == "my_3c"].mean() ** 0.5
    )


def test_imputation_does_not_leak_target_score_or_held_out_customers(sample):
    profiles = customer_profiles(sample.feature_feed)
    perturbed_df = profiles.withColumn(
        "profile",
        F.when(is_held_out(), F.reverse("profile")).otherwise(F.col("profile")),
    )
    weights = ImputationModel.fit(profiles).weights
    assert not np.diag(weights).any()
    np.testing.assert_allclose(
        ImputationModel.fit(perturbed_df).weights, weights, atol=1e-9
    )


def test_card_propensity_auc_is_as_good_as_reference_logistic_regression(store, medium):
    actual = to_pandas_by_customer(
        training.score_card_propensity(store, medium.feature_feed)
    )
    profiles = compute_reference_profiles(medium)
    features = impute_means(profiles).assign(constant=1).to_numpy()
    is_test = held_out(profiles.index)
    x_train = features[~is_test]
    y_train = actual.holder[~is_test].to_numpy()
    weights = np.zeros(features.shape[1])
    for _ in range(15):
        probs = 1 / (1 + np.exp(-x_train @ weights))
        weights += np.linalg.solve(
            x_train.T * (probs * (1 - probs)) @ x_train, x_train.T @ (y_train - probs)
        )
    model_auc = auc(actual.propensity[is_test], actual.holder[is_test])

    assert (
        list(actual.held_out) == list(is_test) and actual.propensity.between(0, 1).all()
    )
    assert model_auc >= auc(features[is_test] @ weights, actual.holder[is_test]) - 0.01
    assert quality(store) == {"auc": pytest.approx(model_auc, abs=0.002)}
    loaded_model = load_model(store, "card_propensity", LogisticModel)
    rescored_df = propensity.with_propensity(
        customer_profiles(medium.feature_feed), loaded_model
    )
    np.testing.assert_allclose(
        to_pandas_by_customer(rescored_df).propensity, actual.propensity
    )


def test_switch_risk_outperforms_group_switch_rate_baseline(store, large):
    key_cols = ["cust_uuid", "create_datetime"]
    scored_df = training.score_switch_risk(store, large.assignment_log)
    actual = scored_df.toArrow().to_pandas().sort_values(key_cols, ignore_index=True)
    log = pd.read_parquet(
        large.path("assignment_log"), columns=[*key_cols, "group_uuid"]
    ).dropna()
    runs = log.sort_values([*key_cols, "group_uuid"]).drop_duplicates(
        key_cols, ignore_index=True
    )
    next_group = runs.groupby("cust_uuid").group_uuid.shift(-1)
    has_label = next_group.notna()
    switched = next_group != runs.group_uuid
    is_test = held_out(runs.cust_uuid)
    baseline = runs.group_uuid.map(
        switched[has_label & ~is_test].groupby(runs.group_uuid).mean()
    ).fillna(0)

    assert actual[key_cols].equals(runs[key_cols]) and actual.risk.between(0, 1).all()
    assert list(actual.switched) == [
        label if is_known else None
        for label, is_known in zip(switched, has_label, strict=True)
    ]
    eval_mask = has_label & is_test
    assert (
        auc(actual.risk[eval_mask], switched[eval_mask])
        > auc(baseline[eval_mask], switched[eval_mask]) + 0.02
    )


@pytest.mark.parametrize(("data", "least_gain"), [("large", 1.5), ("awkward", 0)])
def test_recommendations_exclude_current_tags_and_outperform_popularity_baseline(
    request, store, data, least_gain
):
    data = request.getfixturevalue(data)
    snapshots = data.customer_tags
    current_tags, future_tags = (
        {
            row.cust_uuid: normalize_tag_set(row.tags)
            for row in snapshots.where(f"exec_date = '{day}'").collect()
        }
        for day in list_completed_days(snapshots, data.run_status)[-2:]
    )
    tag_counts = Counter(tag for tags in current_tags.values() for tag in tags)
    popular_tags = sorted(tag_counts, key=lambda tag: (-tag_counts[tag], tag))
    candidates = {
        customer: [tag for tag in popular_tags if tag not in tags]
        for customer, tags in current_tags.items()
        if customer is not None
    }
    actual = collect_rows(
        training.backtest_next_tags(store, snapshots, data.run_status)
    )

    expected_ranks = Counter(
        (customer, rank)
        for customer, tags in candidates.items()
        for rank in range(1, len(tags[:5]) + 1)
    )
    assert (
        Counter((customer, rank) for customer, rank, _ in actual.elements())
        == expected_ranks
    )
    assert len(
        {(customer, tag) for customer, _, tag in actual if tag in candidates[customer]}
    ) == len(expected_ranks)
    model_hits = sum(
        tag in future_tags.get(customer, ()) for customer, _, tag in actual
    )
    baseline_hits = sum(
        tag in future_tags.get(customer, ())
        for customer, tags in candidates.items()
        for tag in tags[:5]
    )
    assert quality(store) == {
        "hits by model": model_hits,
        "hits by popularity": baseline_hits,
    }
    assert model_hits > least_gain * baseline_hits


def test_recommendations_outperform_popularity_baseline_with_one_training_day(
    store, large
):
    last_two_days_df = filter_by_days(
        large.customer_tags,
        list_completed_days(large.customer_tags, large.run_status)[-2:],
    )
    training.backtest_next_tags(store, last_two_days_df, large.run_status)
    assert quality(store)["hits by model"] > 1.5 * quality(store)["hits by popularity"]


def test_lapsed_tags_have_unbounded_lookback(table):
    snapshot_rows = [
        ("c", ["old"] if day == 0 else ["new"], f"{day:02d}") for day in range(22)
    ]
    history = tag_history(
        table("cust_uuid string, tags array<string>, exec_date string", *snapshot_rows)
    )
    assert collect_rows(history, "lapsed") == {((),): 1, (("old",),): 21}


@pytest.mark.parametrize(
    ("query", "prediction"),
    [
        (predictions.cluster_customers, "squared_distance"),
        (predictions.score_outliers, "squared_distance"),
        (predictions.impute_missing_scores, "predicted"),
        (predictions.card_propensity, "propensity"),
        (predictions.group_switch_risk, "risk"),
        (predictions.recommend_next_tags, "tag_rank"),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_models_handle_small_and_empty_datasets(
    spark, awkward, empty, query, prediction
):
    predicted = query(spark, awkward.folder).toArrow()[prediction].to_numpy()
    assert len(predicted) and np.isfinite(predicted).all()
    assert query(spark, empty.folder).isEmpty()
