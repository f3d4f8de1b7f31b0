"""Reconstruct conversation threads from email or forum messages that are linked only by quoted text.

A line's quote level is its number of leading `>` marks. A *passage* is a run of non-blank lines at one level, keyed by
the hash of its lower-cased words so that it still matches after re-wrapping. A *mention* is an occurrence of a passage
in a message, either as original text (`is_offer`) or as a quote. A *source* is a message with the passage unquoted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.functions.quoting import sql_text
from tagloom.llm.corpus import WORD_PATTERN, deduplicate_by_id, text_or_empty
from tagloom.scaling.ordered import (
    RANGE_BUCKET,
    with_range_buckets,
    with_previous,
    with_exclusive_cumsum,
)
from tagloom.scaling.scratch import stored
from tagloom.scaling.skew import salted_join

_QUOTE_PREFIX_PATTERN = sql_text(r"^(?:[ \t]*+>)++ ?")
# Attribution lines that email clients insert before a quote, in English, German, French and Spanish.
_ATTRIBUTION_PATTERN = sql_text(
    r"(?:\bwrote|\bwrites|\bschrieb\b.{0,200}|a écrit ?|\bescribió):\s*$"
)

_LINES_SQL = rf"""
    transform(split(text, '\r?\n'), line -> struct(
        regexp_count(regexp_extract(line, {_QUOTE_PREFIX_PATTERN}, 0), '>') AS level,
        regexp_replace(line, {_QUOTE_PREFIX_PATTERN}, '') AS content,
        NOT line RLIKE {sql_text(r"[^>\s]")} AS blank))
"""
_WITHOUT_ATTRIBUTIONS_SQL = f"""
    filter(lines, (line, i) -> NOT coalesce(
        get(lines, i + IF(get(lines, i + 1).blank, 2, 1)).level > line.level AND line.content RLIKE {_ATTRIBUTION_PATTERN},
        false))
"""
_BODY_SQL = (
    r"btrim(array_join(filter(said, line -> line.level = 0).content, '\n'), ' \t\r\n')"
)


def _passage_boundaries_sql(step: int) -> str:
    """Build SQL for the indexes of the lines that start (`step` = -1) or end (`step` = 1) a passage."""
    same_passage = (
        f"get(said, i + {step}).level = line.level AND NOT get(said, i + {step}).blank"
    )
    return f"array_compact(transform(said, (line, i) -> IF(line.blank OR coalesce({same_passage}, false), NULL, i)))"


_WORDS_SQL = f"regexp_extract_all(array_join(slice(said, head + 1, tail - head + 1).content, ' '), {sql_text(WORD_PATTERN)}, 0)"
_PASSAGES_SQL = f"""
    transform(
        zip_with({_passage_boundaries_sql(-1)}, {_passage_boundaries_sql(1)}, (head, tail) -> struct(said[head].level AS level, {_WORDS_SQL} AS words)),
        run -> struct(run.level, size(run.words) AS words, unhex(md5(lower(array_join(run.words, ' ')))) AS digest))
"""
_KEY_SUFFIXES_SQL = "array_compact(transform(own, (passage, i) -> IF(passage.searched, slice(own.key, i + 1, size(own)), NULL)))"
# Sorting puts each quoted passage directly after the zero-weight `tail` entry with the same key, if there is one.
_SHARED_WORDS_SQL = """
    transform(
        array(sort_array(concat(quoted, transform(tail, written -> struct(written AS key, 0L AS words))))),
        merged -> aggregate(
            filter(merged, (this, i) -> this.key = get(merged, i - 1).key), 0L, (total, this) -> total + this.words))[0]
"""


def link_conversations(messages: DataFrame) -> DataFrame:
    """Thread messages with `message_id`, an orderable `sent_at`, `author` and `text`, and strip their quoted text.

    Returns one row per message: the id of its thread's root message as `conversation_id`, its zero-based `turn`,
    `message_id`, `parent_id`, `depth`, `author`, and the `text` without quotes or "... wrote:" attribution lines.
    Turns are ordered by depth, timestamp and id, so a reply always follows its parent.

    The parent is the earlier source of the least deeply quoted passages, so a reply with a missing parent links to its
    grandparent. Ties are broken by context (the source also quotes what the reply shows one level deeper), then by the
    most quoted words, then by the latest message. A message with no matching quotes starts a new conversation.

    Null text is treated as empty, null timestamps sort first, and equal timestamps are ordered by id. Rows with a null
    id are dropped, rows are deduplicated by id, and other columns are ignored. Empty input returns no rows.
    """
    messages = deduplicate_by_id(
        messages.select("message_id", "sent_at", "author", "text"), "message_id"
    )
    parsed = stored(parse_quotations(messages))
    replies = parsed.select("message_id", "sent_at").join(
        _find_parents(parsed), "message_id", "left"
    )
    order_cols = ["depth", "sent_at", "message_id"]
    threads = with_range_buckets(_with_roots(replies), ["conversation_id"], order_cols)
    turns = with_exclusive_cumsum(
        threads, ["conversation_id"], F.col(RANGE_BUCKET), order_cols, "turn", F.lit(1)
    )
    return turns.join(
        parsed.select("message_id", "author", "text"), "message_id"
    ).select(
        "conversation_id", "turn", "message_id", "parent_id", "depth", "author", "text"
    )


def parse_quotations(messages: DataFrame) -> DataFrame:
    """Strip quotes and attribution lines from `text`, and add `passages` with their `level`, `words` and `digest`."""
    other_cols = [name for name in messages.columns if name != "text"]
    lines = messages.withColumn("text", text_or_empty()).withColumn(
        "lines", F.expr(_LINES_SQL)
    )
    cleaned = lines.withColumn("said", F.expr(_WITHOUT_ATTRIBUTIONS_SQL))
    return cleaned.select(
        *other_cols,
        F.expr(f"{_BODY_SQL} AS text"),
        F.expr(f"{_PASSAGES_SQL} AS passages"),
    )


def _find_parents(parsed: DataFrame) -> DataFrame:
    """Find the best earlier source for each reply without joining it to every source of a frequent passage.

    The latest earlier source of each passage determines the top-priority quote level and context. If all passages at
    that priority resolve to one message, it is the parent. Otherwise they are `disputed`, and the current `best` is
    only a lower bound.
    """
    mentions = _mentions(parsed)
    priority = "struct(-level AS height, in_context)"
    top_matches = (
        _with_latest_original(mentions)
        .selectExpr(
            "*",
            f"{priority} = max({priority}) OVER (PARTITION BY message_id) AS decides",
        )
        .filter("decides")
        .groupBy("message_id", "sent_at", "key", "original")
        .agg(F.sum("words").alias("words"))
        .selectExpr(
            "*", "sum(words) OVER (PARTITION BY message_id, original) AS credit"
        )
    )
    has_single_source = "min(original.message_id) = max(original.message_id)"
    replies = stored(
        top_matches.groupBy("message_id", "sent_at").agg(
            F.expr("max(struct(credit AS words, original)) AS best"),
            F.expr(
                f"IF({has_single_source}, NULL, collect_list(struct(key, words, original))) AS disputed"
            ),
        )
    )
    scores = replies.select("message_id", "best.*")
    ambiguous = replies.selectExpr("message_id", "sent_at", "best", "inline(disputed)")
    if not ambiguous.isEmpty():
        scores = scores.unionByName(
            _find_competing_originals(ambiguous, mentions.filter("is_offer"))
        )
    return scores.groupBy("message_id").agg(
        F.expr("max_by(original.message_id, struct(words, original)) AS parent_id")
    )


def _mentions(parsed: DataFrame) -> DataFrame:
    """Explode passages into rows with their digest as `key`.

    If the message has a passage one level deeper, an extra `in_context` row appends the first such digest to the key.
    """
    first_per_level = """
        map_from_entries(transform(array_distinct(passages.level), level ->
            (level, element_at(passages, CAST(array_position(passages.level, level) AS int)).digest)))
    """
    with_first_digests = parsed.selectExpr(
        "message_id", "sent_at", "passages", f"{first_per_level} AS firsts"
    )
    passages = with_first_digests.selectExpr(
        "message_id", "sent_at", "firsts", "inline(passages)"
    )
    keys = "array_compact(array(digest, concat(digest, try_element_at(firsts, level + 1))))"
    return passages.selectExpr(
        "message_id",
        "sent_at",
        "level",
        "words",
        "level = 0 AS is_offer",
        f"posexplode({keys}) AS (in_context, key)",
    )


def _with_latest_original(mentions: DataFrame) -> DataFrame:
    """As-of join each quote to the latest earlier source of its `key` as `original`, dropping unmatched quotes."""
    order_cols = ["sent_at", "message_id", "is_offer"]
    source = {"original": F.when(F.col("is_offer"), F.struct("sent_at", "message_id"))}
    matched = with_previous(
        with_range_buckets(mentions, ["key"], order_cols),
        ["key"],
        F.col(RANGE_BUCKET),
        order_cols,
        source,
    )
    return matched.filter("NOT is_offer AND original IS NOT NULL")


def _find_competing_originals(ambiguous: DataFrame, sources: DataFrame) -> DataFrame:
    """Return every `original` that could outscore a reply's `best`, with the number of `words` quoted from it.

    Uses prefix filtering: passages are sorted by ascending frequency, and a source is fully scored at the rarest one
    it shares with the reply. A passage is therefore probed only if it and the more frequent ones could together beat
    `best`, and a source's score depends only on its suffix of passages from that point (`tail`). Sources with equal
    suffixes tie, so only the latest is kept.
    """
    source_counts = sources.groupBy("key").agg(F.count("*").alias("writers"))
    frequencies = stored(
        source_counts.join(ambiguous.select("key").distinct(), "key", "left_semi")
    )
    upper_bound = "sum(words) OVER (PARTITION BY message_id ORDER BY writers DESC, key DESC) AS reach"
    with_bounds = salted_join(ambiguous, frequencies, ["key"]).selectExpr(
        "*", upper_bound
    )
    probes = stored(
        with_bounds.groupBy("message_id", "sent_at", "best").agg(
            F.expr("collect_list(struct(key, words)) AS quoted"),
            F.expr(
                "collect_list(IF(struct(reach AS words, original) > best, key, NULL)) AS keys"
            ),
        )
    ).selectExpr(
        "message_id",
        "sent_at",
        "best.words AS needed",
        "quoted",
        "explode(keys) AS key",
    )

    probe_keys = probes.selectExpr("key", "true AS searched").distinct()
    source_passages = (
        salted_join(sources, frequencies.join(probe_keys, "key", "left"), ["key"])
        .groupBy("message_id", "sent_at", "in_context")
        .agg(F.expr("sort_array(collect_set(struct(writers, key, searched))) AS own"))
    )
    suffixes = stored(
        source_passages.selectExpr(
            "message_id", "sent_at", f"explode({_KEY_SUFFIXES_SQL}) AS tail"
        )
    )
    pairs = salted_join(
        probes, suffixes.selectExpr("tail[0] AS key", "tail").distinct(), ["key"]
    )
    mention_exprs = ["message_id", "sent_at", "unhex(md5(to_json(tail))) AS key"]
    quote_mentions = pairs.selectExpr(
        *mention_exprs, "false AS is_offer", "needed", f"{_SHARED_WORDS_SQL} AS words"
    )
    source_mentions = suffixes.selectExpr(*mention_exprs, "true AS is_offer")
    mentions = (
        quote_mentions.filter("words >= needed")
        .drop("needed")
        .unionByName(source_mentions, allowMissingColumns=True)
    )
    return _with_latest_original(mentions).select("message_id", "words", "original")


def _with_roots(replies: DataFrame) -> DataFrame:
    """Add `conversation_id` and `depth` by pointer doubling, in O(log n) iterations for a thread of depth n."""
    state_cols = {
        "conversation_id": F.coalesce("parent_id", "message_id"),
        "depth": F.col("parent_id").isNotNull().cast("bigint"),
        "at_root": F.col("parent_id").isNull(),
    }
    current = all_nodes = stored(replies.withColumns(state_cols))
    resolved = current.filter("at_root")
    while not (unresolved := current.filter("NOT at_root")).isEmpty():
        ancestors = all_nodes.select(
            F.col("message_id").alias("conversation_id"),
            F.struct(*state_cols).alias("above"),
        )
        updates = {name: F.col("above")[name] for name in state_cols} | {
            "depth": F.expr("depth + above.depth")
        }
        joined = salted_join(unresolved, ancestors, ["conversation_id"])
        current = stored(joined.withColumns(updates).drop("above"))
        all_nodes = resolved.unionByName(current)
        resolved = resolved.unionByName(current.filter("at_root"))
    return resolved.drop("at_root")
