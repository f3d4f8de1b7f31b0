"""Tests for threading messages by their quoted text. All messages are synthetic."""

import random

from tagloom.llm.quotations import link_conversations, parse_quotations
from tests.llm.brute_force import index_by_id

SCHEMA = "message_id bigint, sent_at int, author string, text string"


def link_messages(table, *texts):
    messages = table(
        SCHEMA, *((index, index, "someone", text) for index, text in enumerate(texts))
    )
    return [
        row
        for _, row in sorted(
            index_by_id(link_conversations(messages), "message_id").items()
        )
    ]


def test_parses_quote_levels_and_passages_across_marker_styles(table):
    text = "On Monday, Kim wrote:\r\n\r\n> Lee wrote:\n>> one\n> > two\n>\n> three\n"
    text += "Mine > yours\n\nShe wrote:\nthis\n >>> four"
    (row,) = parse_quotations(table("text string", (text,))).collect()
    assert row.text == "Mine > yours\n\nShe wrote:\nthis"
    assert [passage[:2] for passage in row.passages] == [
        (2, 2),
        (1, 1),
        (0, 3),
        (0, 3),
        (3, 1),
    ]


def test_links_replies_with_rewrapped_partial_and_nested_quotes(table):
    rows = link_messages(
        table,
        "Shall we meet\non Friday?\n\nBring the plans.",
        "Kim wrote:\n> SHALL we\n>   meet on Friday?\n\nYes.",
        "> Bring the plans.\nWhich ones?",
        "Good.\n\n> > Shall we meet on Friday?\n>\n> Yes.",
        "> A message that is lost.\n> > Which ones?\nAll of them.",
        "> Nobody said this.\nA new topic.",
        None,
        "> Yes.",
    )
    assert [
        (row.conversation_id, row.turn, row.parent_id, row.depth, row.text)
        for row in rows[1:]
    ] == [
        (0, 1, 0, 1, "Yes."),
        (0, 2, 0, 1, "Which ones?"),
        (0, 3, 1, 2, "Good."),
        (0, 4, 2, 2, "All of them."),
        (5, 0, None, 0, "A new topic."),
        (6, 0, None, 0, ""),
        (0, 5, 1, 2, ""),
    ]


def test_ambiguous_quote_resolves_by_context_then_latest_earlier_message(table):
    rows = link_messages(
        table,
        "> Thanks!\nToo early.",
        "First question",
        "Second question",
        "> First question\nThanks!",
        "> Second question\nThanks!",
        ">> First question\n> Thanks!\nWelcome.",
        "> Thanks!\nThanks!",
    )
    assert [row.parent_id for row in rows] == [None, None, None, 1, 2, 3, 4]


def test_duplicated_footer_still_counts_towards_quoted_message(table):
    question = "Who has the spare key?"
    footer = "footer " * 40
    rows = link_messages(
        table,
        f"{question}\n\n{footer}",
        f"Unrelated.\n\n{footer}",
        f"> {question}\n>\n> {footer}\nI do.",
        "> I do.",
    )
    assert [
        (row.conversation_id, row.turn, row.parent_id, row.depth) for row in rows
    ] == [
        (0, 0, None, 0),
        (1, 0, None, 0),
        (0, 1, 0, 1),
        (0, 2, 2, 2),
    ]


def test_partially_quoted_parent_need_not_be_latest_source_of_any_passage(table):
    rows = link_messages(
        table, "one\n\ntwo\n\nthree", "one", "two", "> one\n>\n> two", "one\n\ntwo"
    )
    assert [row.parent_id for row in rows] == [None, None, None, 0, None]


def test_parent_ids_match_brute_force(table):
    rng = random.Random(3)
    passages = [f"word{n} " * rng.randint(1, 4) for n in range(40)]
    weights = [1 / (n + 1) for n in range(40)]
    messages = [
        [
            rng.choices(passages, weights, k=rng.randint(0, max_passages))
            for max_passages in (5, 5, 2)
        ]
        + [[]]
        for _ in range(400)
    ]

    def find_parent(message_id: int) -> int | None:
        reply, scores = messages[message_id], []
        for candidate_id, (unquoted, quoted, *_) in enumerate(messages[:message_id]):
            for level in (1, 2):
                if matched_words := sum(
                    len(passage.split())
                    for passage in reply[level]
                    if passage in unquoted
                ):
                    scores.append(
                        (
                            -level,
                            bool(quoted) and quoted[:1] == reply[level + 1][:1],
                            matched_words,
                            candidate_id,
                        )
                    )
        return max(scores)[-1] if scores else None

    texts = [
        "\n\n".join(
            ">" * level + text
            for level, level_passages in enumerate(levels)
            for text in level_passages
        )
        for levels in messages
    ]
    assert [row.parent_id for row in link_messages(table, *texts)] == [
        find_parent(message_id) for message_id in range(len(messages))
    ]


def test_deep_and_wide_threads_preserve_reply_order(table):
    deep_thread = [f"> step {step - 1}\nstep {step}" for step in range(70)]
    wide_thread = [
        "poll " * 50_000,
        *(f"> {'poll ' * 50_000}\nvote" for _ in range(2)),
        *["> vote\n+1"] * 300,
    ]
    rows = link_messages(table, *deep_thread, *wide_thread)
    assert [(row.conversation_id, row.turn, row.depth) for row in rows[:70]] == [
        (0, step, step) for step in range(70)
    ]
    assert [(row.conversation_id, row.turn) for row in rows[70:]] == [
        (70, turn) for turn in range(303)
    ]


def test_handles_nulls_ties_duplicates_and_column_name_collisions(table):
    rows = [
        (1, None, None, "hello"),
        (1, None, None, "hello"),
        (None, 1, "a", "hello"),
        (3, 5, "b", "> hi\nthere"),
    ]
    rows += [(2, 5, "c", "> hello\nhi"), (2, 9, "c", "zzz")]
    messages = table(SCHEMA, *rows).selectExpr(
        "*", "1 AS lines", "2 AS passages", "3 AS depth", "4 AS turn"
    )
    actual = sorted(
        link_conversations(messages)
        .select("turn", "message_id", "parent_id", "text")
        .collect()
    )
    assert actual == [(0, 1, None, "hello"), (1, 2, 1, "hi"), (2, 3, 2, "there")]


def test_empty_input_returns_no_rows(table):
    assert link_conversations(table(SCHEMA)).count() == 0
