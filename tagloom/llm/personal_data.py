"""Finding personal data by weak supervision: patterns propose spans, labelers vote, and a classifier decides."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.llm.corpus import documents
from tagloom.llm.personal_data_rules import FEATURES, KINDS, LABELERS, condition_by_kind
from tagloom.llm.spans import find_matches
from tagloom.llm.weak_supervision import WeakClassifier, train_from_votes
from tagloom.scaling.scratch import stored

HIGH_CONFIDENCE_KINDS = tuple(name for name, kind in KINDS.items() if kind.certain)

_CONTEXT_CHARS = 48


def find_personal_data(
    docs: DataFrame, classifier: WeakClassifier | None = None, cutoff: float = 0.6
) -> DataFrame:
    """Detect PII and return one row per document with `doc_id` and its `spans`, sorted by kind and start.

    Each span has a `kind`, `start` and exclusive `end` in code points, the classifier's `probability`, and a `certain`
    flag. The flag marks well-formed email addresses, IP addresses, card numbers and international phone numbers, which
    are always reported. Other candidates are reported if their probability is at least `cutoff`. Matches of a
    high-confidence kind that fail validation, such as a mistyped card number, get a `_like` suffix on their kind. If no
    `classifier` is given, one is trained on `docs`.

    A null or empty text has no spans. Spans of different kinds may overlap. Rows with a null id are dropped, rows with
    the same id count as one document, and other columns are ignored. An empty corpus returns no rows.
    """
    candidates_df = stored(label_candidates(docs))
    classifier = classifier or train_span_classifier(candidates_df)
    is_high_confidence_kind = F.col("kind").isin(*HIGH_CONFIDENCE_KINDS)
    is_certain = is_high_confidence_kind & F.col("valid")
    is_near_match = is_high_confidence_kind & ~F.col("valid")
    scored_df = candidates_df.withColumns(
        {"certain": is_certain, "probability": classifier.probability()}
    )
    kind = F.when(is_near_match, F.concat("kind", F.lit("_like"))).otherwise(
        F.col("kind")
    )
    span = F.struct(
        kind.alias("kind"),
        "start",
        "end",
        "certain",
        F.round("probability", 6).alias("probability"),
    )
    sortable_span = F.struct(
        is_near_match,
        F.array_position(F.lit(list(KINDS)), F.col("kind")),
        "start",
        span.alias("span"),
    )
    reported_span = F.when(
        F.col("certain") | (F.col("probability") >= cutoff), sortable_span
    )
    return scored_df.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(reported_span))["span"].alias("spans")
    )


def label_candidates(docs: DataFrame) -> DataFrame:
    """Return every candidate span with one vote column per labeling function.

    A document with no candidates gets a single row with a null `kind`.
    """
    texts_df = documents(docs).withColumn("has_digits", F.col("text").rlike("[0-9]"))
    patterns = {name: kind.pattern for name, kind in KINDS.items()}
    matches_df = find_matches(
        texts_df,
        patterns,
        {name: kind.gate for name, kind in KINDS.items()},
        _CONTEXT_CHARS,
    )
    normalized_df = matches_df.withColumns(
        {
            "digits": F.regexp_replace("value", "[^0-9]", ""),
            "before": F.lower("before"),
            "after": F.lower("after"),
        }
    )
    validated_df = normalized_df.withColumn(
        "valid",
        F.expr(condition_by_kind({name: kind.valid for name, kind in KINDS.items()})),
    )
    return validated_df.withColumns(
        {name: F.expr(vote_expr) for name, vote_expr in LABELERS.items()}
    )


def train_span_classifier(candidates_df: DataFrame) -> WeakClassifier:
    """Estimate labeling function accuracies on the full `label_candidates` output and train on the resulting labels."""
    return train_from_votes(
        candidates_df.filter("kind IS NOT NULL"), list(LABELERS), FEATURES
    )
