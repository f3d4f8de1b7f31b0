"""Tests for exact text statistics, outlier-robust covariance estimation and document quality filtering."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagloom.llm import queries
from tagloom.llm.quality import judge_quality
from tagloom.llm.robust_covariance import chi_squared_quantile, fit_robust_estimates
from tagloom.llm.text_statistics import text_statistics
from tests.llm.brute_force import index_by_id, generate_text, compute_text_stats
from tests.llm.conftest import SCHEMA


def assert_counts(rows, texts):
    assert rows.keys() == texts.keys()
    for doc_id, text in texts.items():
        counts = compute_text_stats(text)
        assert {name: rows[doc_id][name] for name in counts} == counts
        assert rows[doc_id].base_failed == (
            counts["n_words"] < 50 or 2 * counts["n_repeat_words"] > counts["n_words"]
        )
        assert not (rows[doc_id].base_failed and rows[doc_id].kept)


@pytest.mark.parametrize(
    "chance, degrees, value", [(0.95, 1, 3.841), (0.99, 8, 20.09), (0.975, 5, 12.833)]
)
def test_chi_squared_quantiles_match_reference_values(chance, degrees, value):
    assert chi_squared_quantile(chance, degrees) == pytest.approx(value, abs=1e-3)


def test_edge_case_counts_are_exact_and_small_corpus_skips_outlier_scoring(
    corpus, odd_texts
):
    texts = [*odd_texts, "a a a a", "a b c a b c", "a b c d a b c e", "ab c d a bc d"]
    rows = index_by_id(judge_quality(corpus(*texts)))
    assert_counts(rows, dict(enumerate(texts)))
    assert all(
        row.distance is None and row.kept != row.base_failed for row in rows.values()
    )


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark, corpus):
    hashed_words = (
        spark.range(400_000)
        .selectExpr("md5(string(id)) AS word")
        .selectExpr("*", "hash('a', 'b', word) AS key")
    )
    hash_groups = hashed_words.groupBy("key").agg(
        F.min("word").alias("one"), F.max("word").alias("other")
    )
    _, word_a, word_b = hash_groups.filter("one != other").first()
    stats = index_by_id(
        text_statistics(
            corpus(
                f"a b {word_a} a b {word_b}",
                f"a b {word_a} x a b {word_b} y a b {word_a}",
            )
        )
    )
    assert [stats[doc_id].n_repeat_words for doc_id in (0, 1)] == [0, 6]


def test_robust_fit_recovers_cohort_parameters_with_forty_percent_outliers(table):
    rng = np.random.default_rng(4)
    true_params = {
        1: ([0, 50], [[400, 360], [360, 400]]),
        2: ([-80, 0], [[100, -50], [-50, 900]]),
    }
    rows = []
    for cohort, (mean, covariance) in true_params.items():
        rows += [
            (cohort, *point)
            for point in rng.multivariate_normal(mean, covariance, 1_200).tolist()
        ]
        rows += [
            (cohort, *point) for point in rng.normal([150, -150], 25, (800, 2)).tolist()
        ]
    estimates = index_by_id(
        fit_robust_estimates(table("cohort int, x0 double, x1 double", *rows), 2).table,
        "cohort",
    )
    for cohort, (mean, covariance) in true_params.items():
        row = estimates[cohort]
        cholesky = np.array([[row.l0_0, 0], [row.l1_0, row.l1_1]])
        assert [row.m0, row.m1] == pytest.approx(mean, abs=3)
        assert cholesky @ cholesky.T == pytest.approx(
            np.array(covariance), rel=0.25, abs=25
        )


def test_documents_are_scored_within_their_language_and_source(table):
    rng = random.Random(5)

    def generate_tabular_text() -> str:
        return generate_text(rng, 90).replace(" ", " | ")

    inliers = [
        (generate_text(rng, rng.randint(60, 900)), "en", source)
        for source in ["web"] * 40 + ["rare"] * 2
    ]
    inliers += [(generate_tabular_text(), None, None) for _ in range(20)]
    outliers = [(generate_tabular_text(), "en", "web") for _ in range(8)]
    outliers += [
        (generate_text(rng, 90).upper(), "en", "rare"),
        (generate_text(rng, 90), None, None),
    ]
    rows = index_by_id(
        judge_quality(
            table(
                SCHEMA,
                *((doc_id, *row) for doc_id, row in enumerate(inliers + outliers)),
            )
        )
    )
    assert [rows[doc_id].kept for doc_id in sorted(rows)] == [True] * len(inliers) + [
        False
    ] * len(outliers)


def test_rejects_repetition_outliers_below_fixed_threshold(corpus):
    # Use 100 synthetic words of equal length so that the texts differ only in repetition.
    words = [f"w{n:03}" for n in range(100)]

    def with_repeated_words(percent: int) -> str:
        return " ".join(words[: 100 - percent // 2] + words[: percent // 2])

    def with_repeated_lines(percent: int) -> str:
        return "\n".join(
            "same" if n % 2 == 0 and n <= 2 * percent else word
            for n, word in enumerate(words)
        )

    inliers = [
        make_text(percent)
        for make_text in (with_repeated_words, with_repeated_lines)
        for percent in [0] * 50 + [4, 10, 20]
    ]
    repeated_words_and_lines = "\n".join(words[:60] + ["same"] * 40)
    outliers = [
        with_repeated_words(48),
        with_repeated_lines(48),
        repeated_words_and_lines,
    ]
    rows = index_by_id(judge_quality(corpus(*inliers, *outliers)))
    assert not any(row.base_failed for row in rows.values())
    assert [rows[doc_id].kept for doc_id in sorted(rows)] == [True] * len(inliers) + [
        False
    ] * len(outliers)


def test_stored_corpus_predictions_match_holdout_labels(spark, data_dir, stored_texts):
    rows = index_by_id(queries.quality_outliers(spark, data_dir))
    assert_counts(rows, stored_texts)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").collect()
    for quality, min_recall in [(1, 0.99), (0, 0.9)]:
        predictions = [
            row
            for label in labels
            if label.quality == quality and (row := rows[label.doc_id]).n_words >= 50
        ]
        assert (
            sum(row.kept == bool(quality) for row in predictions)
            >= min_recall * len(predictions)
            > 0
        )
