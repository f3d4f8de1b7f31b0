"""Regex-based secret scanning, using a trigram index to prefilter the documents for each rule."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.llm.corpus import documents
from tagloom.llm.spans import find_matches
from tagloom.llm.trigram_index import BIT_MASK_SQL, BLOCK_ID_SQL, TrigramIndex
from tagloom.llm.trigram_query import MATCH_ALL, build_trigram_query
from tagloom.scaling.bounded import broadcast_if_small
from tagloom.scaling.scratch import stored


@dataclass(frozen=True)
class Rule:
    """A Java regex rule. Matches whose capture `group` is shorter than `min_length` are dropped and not rescanned."""

    pattern: str
    group: int = 0
    min_length: int = 1


GENERIC_RULES = {
    "assign": Rule(
        r"""((?i:password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": Rule("AKIA[A-Z0-9]{12,}"),
    "hex": Rule("[0-9a-f]{32,}"),
}

_KEY_LABEL = "[A-Z ]{0,20}PRIVATE KEY-----"
_BODY_AND_END = f"(?:[^-]++|-(?!----))*+-----END {_KEY_LABEL}"
# If the END line is missing, the match extends over encryption headers, long base64 runs and base64-only lines.
# The key may be quoted, commented out or in a string literal. Possessive quantifiers avoid Java recursion on long keys.
_BASE64 = r"(?:[A-Za-z0-9+/=]|\\/)"
_LONG_RUN = rf"""(?:[\s>#*"',]|\\[rn]|\+\s|//\s)*+(?:(?:Proc-Type|DEK-Info): *+[\w,-]++|{_BASE64}{{16,}}+)"""
_SHORT_LINE = rf"""[ \t]*+(?:[\r\n]|\\[rn])++[ \t>#]*+{_BASE64}++(?=[ \t]*+(?:[\r\n"'\\]|\.\.\.|$))"""

# Publicly documented key and token formats.
FORMAT_RULES = {
    "private_key": Rule(
        f"-----BEGIN {_KEY_LABEL}(?:{_BODY_AND_END}|(?:{_LONG_RUN}|{_SHORT_LINE})*+)"
    ),
    "github_token": Rule("gh[oprsu]_[A-Za-z0-9]{36,}"),
    "slack_token": Rule("xox[abprs]-[A-Za-z0-9-]{10,}"),
    "google_key": Rule("AIza[A-Za-z0-9_-]{35}"),
    "stripe_key": Rule("[rs]k_live_[A-Za-z0-9]{16,}"),
    "web_token": Rule(
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]*"
    ),
    "bearer_token": Rule("(?i:authorization: bearer) [A-Za-z0-9._~+/=-]{16,}"),
    "url_password": Rule(r"://[^\s/:@]++:[^\s/@]{4,}+@"),
}

RULES = GENERIC_RULES | FORMAT_RULES


def find_secrets(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    index: TrigramIndex | None = None,
) -> DataFrame:
    """Return one row per document with `doc_id` and the `spans` of its secrets, sorted by start, then rule order.

    Each span has the rule name as `kind`, plus `start` and exclusive `end` in code points. Spans of the same kind are
    leftmost and non-overlapping. A rule without required trigrams runs on every text. A prebuilt `index` of the same
    documents can be reused across scans with different rules; if omitted, it is built as needed.

    A null or empty text has no spans. Rows with a null id are dropped, rows with the same id are treated as one
    document, other columns are ignored and an empty corpus returns no rows.
    """
    if not rules:
        raise ValueError("Give at least one rule.")
    texts = documents(docs)
    queries = {kind: build_trigram_query(rule.pattern) for kind, rule in rules.items()}
    mask_columns = {
        kind: f"rule_{i}"
        for i, (kind, query) in enumerate(queries.items())
        if query != MATCH_ALL
    }
    if mask_columns:
        index = index or TrigramIndex.build(docs)
        candidates = stored(
            index.candidates(
                {column: queries[kind] for kind, column in mask_columns.items()}
            )
        )
        lookup = broadcast_if_small(candidates, candidates.count() * len(mask_columns))
        texts = texts.withColumn("block", F.expr(BLOCK_ID_SQL)).join(
            lookup, "block", "left"
        )
    prefilters = {
        kind: f"{column} & {BIT_MASK_SQL} != 0" for kind, column in mask_columns.items()
    }
    matches = find_matches(
        texts, {kind: rule.pattern for kind, rule in rules.items()}, prefilters
    )

    meets_min_length = F.lit(False)
    for kind, rule in rules.items():
        secret = (
            F.regexp_extract("value", rule.pattern, rule.group)
            if rule.group
            else F.col("value")
        )
        meets_min_length = F.when(
            F.col("kind") == kind, F.length(secret) >= rule.min_length
        ).otherwise(meets_min_length)
    span = F.struct("kind", "start", "end").alias("span")
    sortable_span = F.when(
        meets_min_length,
        F.struct("start", F.array_position(F.lit(list(rules)), F.col("kind")), span),
    )
    return matches.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(sortable_span))["span"].alias("spans")
    )
