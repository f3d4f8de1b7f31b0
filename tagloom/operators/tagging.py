"""Tag customers whose feature scores meet the rule thresholds.

The daily job uses `tag_customers`. `unpivot_scores`, `apply_thresholds` and `collect_tags` produce the same tags via
one row per threshold hit, which shows why a customer received each tag.
"""

from collections.abc import Mapping, Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.feed_layout import FEATURES, ID_COLUMN, TAG_NAMES, Feature
from tagloom.functions.quoting import sql_array, sql_name, sql_texts
from tagloom.operators.scoring import score_features, score_sql
from tagloom.scaling.bounded import collect_if_small

# The JVM does not JIT-compile generated methods larger than 8,000 bytes, and interpreting them is several times slower.
# Expressions over all tags are therefore split into chunks of these sizes.
_TAGS_PER_WORD = 16
_TAGS_PER_LOOKUP = 4
_TAGS_PER_UNPIVOT = 17

# Maximum number of distinct rules to inline in the query plan; larger rule sets use a join.
MAX_INLINE_RULES = 256


def usable_rules(rules: DataFrame) -> DataFrame:
    """Return `tag_name` and `threshold` for enabled rules with a non-null threshold."""
    return rules.filter("enabled AND threshold IS NOT NULL").select(
        "tag_name", "threshold"
    )


def _filter_rules_by_tags(rules: DataFrame, tags: Sequence[str]) -> DataFrame:
    return usable_rules(rules).filter(f"array_contains({sql_texts(tags)}, tag_name)")


def get_min_thresholds(
    rules: DataFrame, tags: Sequence[str] = TAG_NAMES
) -> dict[str, int]:
    """Return the minimum threshold for each of `tags` that has a usable rule. Collects at most one row per tag."""
    return dict(
        _filter_rules_by_tags(rules, tags)
        .groupBy("tag_name")
        .min("threshold")
        .collect()
    )


class TagBitmask:
    """Encodes tags as bits in a few integer columns (words), so a customer's rows can be aggregated with bitwise OR.

    Partial aggregation runs map-side, so the shuffle carries four integers per customer instead of one row per tag.
    Even a skewed id covering a third of the feed produces only one row per task.
    """

    def __init__(self, conditions: Mapping[str, str], name: str = "bits"):
        """`conditions` maps each tag to a SQL predicate that is true for rows with that tag."""
        self._conditions = conditions
        self._words = {
            f"_{name}_{i}": tags
            for i, tags in enumerate(batched(sorted(conditions), _TAGS_PER_WORD))
        }
        self._words = self._words or {f"_{name}_0": ()}

    def words(self) -> list[Column]:
        """Return the bitmask columns for a single row."""
        return [
            F.expr(f"{self._bits(tags)} AS {word}")
            for word, tags in self._words.items()
        ]

    def aggregates(self) -> list[Column]:
        """Return aggregate expressions that combine a group's bitmasks with bitwise OR."""
        return [
            F.expr(f"bit_or({self._bits(tags)}) AS {word}")
            for word, tags in self._words.items()
        ]

    def any_set(self) -> Column:
        """Return a predicate that is true if any tag bit is set."""
        return F.expr(f"({' | '.join(self._words)}) != 0")

    def tags(self) -> Column:
        """Decode the bitmask into a sorted tag array, looking up a few bits at a time."""
        lookups = [
            f"{_bitmask_lookup_sql(chunk)}[shiftright({word}, {i * _TAGS_PER_LOOKUP}) & {2**_TAGS_PER_LOOKUP - 1}]"
            for word, tags in self._words.items()
            for i, chunk in enumerate(batched(tags, _TAGS_PER_LOOKUP))
        ]
        return F.expr(f"concat({', '.join(lookups)})" if lookups else sql_texts([]))

    @staticmethod
    def bit_sql(words: str, index: str) -> str:
        """Build SQL that reads a tag's bit (0 or 1) from the `words` array, given its `index` in sorted tag order."""
        return f"getbit({words}[CAST({index} DIV {_TAGS_PER_WORD} AS int)], {index} % {_TAGS_PER_WORD})"

    def _bits(self, tags: Sequence[str]) -> str:
        return (
            " | ".join(
                f"IF({self._conditions[tag]}, {1 << bit}, 0)"
                for bit, tag in enumerate(tags)
            )
            or "0"
        )


def _bitmask_lookup_sql(tags: Sequence[str]) -> str:
    """Build SQL for a lookup array whose element n lists the tags whose bits are set in n."""
    subsets = (
        [tag for bit, tag in enumerate(tags) if mask >> bit & 1]
        for mask in range(2 ** len(tags))
    )
    return f"array({', '.join(map(sql_texts, subsets))})"


def build_threshold_conditions(
    thresholds: Mapping[str, int], features: Sequence[Feature] = FEATURES
) -> dict[str, str]:
    """Map each tag that has a threshold to a SQL predicate testing whether a feed row meets it."""
    return {
        f.tag: f"{score_sql(f)} >= {thresholds[f.tag]}"
        for f in features
        if f.tag in thresholds
    }


def tag_customers(
    feed: DataFrame,
    rules: DataFrame,
    by: Sequence[str] = (),
    features: Sequence[Feature] = FEATURES,
    id_column: str = ID_COLUMN,
) -> DataFrame:
    """Return the `by` columns, `cust_uuid` and sorted `tags` for each customer with a tag in any of their feed rows.

    Null ids are grouped as one customer. Opt-out tags are treated like any other tag and do not exclude customers.
    """
    bitmask = TagBitmask(
        build_threshold_conditions(
            get_min_thresholds(rules, [feature.tag for feature in features]), features
        )
    )
    customers = feed.groupBy(*by, F.col(id_column).alias("cust_uuid")).agg(
        *bitmask.aggregates()
    )
    return customers.filter(bitmask.any_set()).select(
        *by, "cust_uuid", bitmask.tags().alias("tags")
    )


def unpivot_scores(
    scores: DataFrame,
    tags: Sequence[str] = TAG_NAMES,
    at_least: Mapping[str, int] | None = None,
) -> DataFrame:
    """Unpivot to one row per non-null score, with the non-tag columns, `tag_name` and `score`.

    If `at_least` is given, keep only scores that meet the minimum it specifies for their tag.
    """
    id_cols = [sql_name(column) for column in scores.columns if column not in tags]
    chunks_sql = f"array({', '.join(map(sql_array, batched(tags, _TAGS_PER_UNPIVOT)))})"
    tag_index = f"_piece * {_TAGS_PER_UNPIVOT} + _place"
    predicate = "score IS NOT NULL"
    if at_least is not None:
        predicate = f"score >= array({', '.join(str(at_least.get(tag, 'NULL')) for tag in tags)})[{tag_index}]"
    return (
        scores.selectExpr(*id_cols, f"posexplode({chunks_sql}) AS (_piece, _scores)")
        .selectExpr(*id_cols, "_piece", "posexplode(_scores) AS (_place, score)")
        .filter(predicate)
        .selectExpr(*id_cols, f"{sql_texts(tags)}[{tag_index}] AS tag_name", "score")
    )


def apply_thresholds(long_scores: DataFrame, rules: DataFrame) -> DataFrame:
    """Join scores to usable rules on exact tag name and return one hit per rule met, with its `threshold`."""
    hits = long_scores.join(usable_rules(rules), "tag_name").filter(
        "score >= threshold"
    )
    return hits.select(*long_scores.columns, "threshold")


def collect_tags(hits: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate hits per `by` columns and customer into sorted distinct `tags` and their hit counts, `tag_counts`.

    Hits are counted per tag first, so array size is bounded by the number of tags even for skewed ids.
    """
    per_tag = hits.groupBy(*by, "cust_uuid", "tag_name").count()
    agg_df = per_tag.groupBy(*by, "cust_uuid").agg(
        F.expr("sort_array(collect_list(struct(tag_name, count))) AS held")
    )
    return agg_df.select(
        *by,
        "cust_uuid",
        F.col("held.tag_name").alias("tags"),
        F.col("held.count").alias("tag_counts"),
    )


def find_threshold_hits(
    feed: DataFrame, rules: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the hits for every feed row, filtering out scores below their tag's minimum threshold before the join."""
    return apply_thresholds(
        unpivot_scores(score_features(feed, keep), at_least=get_min_thresholds(rules)),
        rules,
    )


def count_tag_hits(
    feed: DataFrame,
    rules: DataFrame,
    by: Sequence[str] = (),
    max_inline_rules: int = MAX_INLINE_RULES,
) -> DataFrame:
    """Count hits per customer and tag, equivalent to applying `collect_tags` to `find_threshold_hits`.

    Small rule sets are inlined into a single aggregation, which avoids generating a row per hit.
    """
    rule_counts = collect_if_small(
        _filter_rules_by_tags(rules, TAG_NAMES)
        .groupBy("tag_name", "threshold")
        .count(),
        max_inline_rules,
    )
    if not rule_counts:
        return collect_tags(find_threshold_hits(feed, rules, by), by)

    score_exprs = {feature.tag: score_sql(feature) for feature in FEATURES}
    terms_by_tag: dict[str, list[str]] = {}
    for tag, threshold, rule_count in sorted(rule_counts):
        terms_by_tag.setdefault(tag, []).append(
            f"IF({score_exprs[tag]} >= {threshold}, {rule_count}L, 0L)"
        )
    sum_exprs = (f"sum({' + '.join(terms)})" for terms in terms_by_tag.values())
    hit_counts = F.expr(f"array({', '.join(sum_exprs)}) AS hits")
    return (
        feed.groupBy(*by, F.col(ID_COLUMN).alias("cust_uuid"))
        .agg(hit_counts)
        .filter("array_max(hits) > 0")
        .selectExpr(
            *by,
            "cust_uuid",
            f"filter({sql_texts(terms_by_tag)}, (tag, place) -> hits[place] > 0) AS tags",
            "array_remove(hits, 0L) AS tag_counts",
        )
    )
