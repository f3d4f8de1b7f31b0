"""Document quality filtering with two fixed thresholds and outlier detection per language and source."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.llm.corpus import documents
from tagloom.llm.robust_covariance import chi_squared_quantile, fit_robust_estimates
from tagloom.llm.text_statistics import text_statistics
from tagloom.scaling.scratch import stored
from tagloom.scaling.skew import broadcast_or_salted_join, salted_join


@dataclass(frozen=True)
class QualityFeature:
    """A SQL `expression` over the text statistics. Differences up to `tolerance` are not a quality signal."""

    expression: str
    tolerance: float


# Length is not a feature, because a long document is not necessarily low quality.
# Repetition is the log ratio of total to non-repeated content, which approximates the repeated fraction when it is
# small. The raw fraction could not deviate enough from a cohort to reject a text until more than half is repeated.
QUALITY_FEATURES = (
    QualityFeature("ln(word_chars / n_words)", 0.08),
    QualityFeature("sqrt(n_symbols / n_words)", 0.06),
    QualityFeature("sqrt(n_capitals / word_chars)", 0.07),
    QualityFeature("ln(n_lines / (n_lines - n_dup_lines))", 0.12),
    QualityFeature("ln(n_words / greatest(n_words - n_repeat_words, 1))", 0.12),
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and outlier detection settings for the quality filter.

    A document needs at least `min_words` words, with at most `max_repeat_percent` in repeated phrases. Its features
    (`traits`) must then lie within the distance that covers the fraction `coverage` of a normal distribution. A source
    with fewer than `min_cohort` eligible documents in a language is scored against the whole language. Outlier
    detection is skipped if the language is also below that size.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    traits: tuple[QualityFeature, ...] = QUALITY_FEATURES
    coverage: float = 0.9999
    min_cohort: int = 12


def judge_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return one row per document with `doc_id`, its `text_statistics`, `base_failed`, `distance` and `kept`.

    `base_failed` flags documents that fail a fixed threshold. The rest are fitted per `lang` and `source` with the
    minimum covariance determinant estimator, which tolerates up to 50% outliers. `distance` is the squared Mahalanobis
    distance from that fit, or null if the document was not scored.

    Null or empty text has no words and fails. A null language or source forms its own group. Rows with a null id are
    dropped, rows are deduplicated by id, and other columns are ignored. An empty corpus returns no rows.
    """
    raw_stats = text_statistics(documents(docs, "lang", "source"))
    stat_cols = [name for name in raw_stats.columns if name not in ("lang", "source")]
    too_short = f"n_words < {max(rules.min_words, 1)}"
    stats = stored(
        raw_stats.selectExpr(
            *stat_cols,
            f"{too_short} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words AS base_failed",
            "xxhash64(to_json(array(lang, source))) AS own",
            "xxhash64(to_json(array(lang))) AS language",
        )
    )
    cohorts = stored(_assign_cohorts(stats.filter("NOT base_failed"), rules.min_cohort))
    feature_exprs = [
        f"IF(base_failed, NULL, ({feature.expression}) / {feature.tolerance}D) AS x{i}"
        for i, feature in enumerate(rules.traits)
    ]
    features = broadcast_or_salted_join(
        stats, cohorts, cohorts.count(), ["own"], "left"
    ).selectExpr("*", *feature_exprs)
    feature_cols = [f"x{i}" for i in range(len(feature_exprs))]
    points = stored(
        features.filter("NOT base_failed").select(
            F.explode("fitted_in").alias("cohort"), *feature_cols
        )
    )

    scored = fit_robust_estimates(points, len(feature_cols)).with_distance(
        features, "left"
    )
    max_distance = chi_squared_quantile(rules.coverage, len(feature_cols))
    kept_expr = (
        f"NOT base_failed AND coalesce(distance <= {max_distance}D, true) AS kept"
    )
    return scored.selectExpr(
        *stat_cols, "base_failed", "round(distance, 6) AS distance", kept_expr
    )


def _assign_cohorts(stats: DataFrame, min_cohort: int) -> DataFrame:
    """Map each language and source to its scoring `cohort` and the cohorts whose fit includes it (`fitted_in`)."""
    group_sizes = stored(stats.groupBy("own", "language").count())
    use_fallback = f"min(count) < {min_cohort} AND sum(count) >= {min_cohort}"
    language_cohorts = group_sizes.groupBy("language").agg(
        F.expr(f"IF({use_fallback}, language, NULL) AS wide")
    )
    candidates = salted_join(group_sizes, language_cohorts, ["language"]).selectExpr(
        "own", f"IF(count >= {min_cohort}, own, NULL) AS narrow", "wide"
    )
    return candidates.selectExpr(
        "own",
        "coalesce(narrow, wide) AS cohort",
        "array_compact(array(narrow, wide)) AS fitted_in",
    )
