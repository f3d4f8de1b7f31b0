"""Tests that redaction masks exactly the given spans, regardless of overlap or text length."""

import random

from tagloom.llm.spans import redact

FINDINGS_SCHEMA = (
    "doc_id bigint, spans array<struct<start: bigint, end: bigint, kind: string>>"
)


def hidden(text: str, spans: list[tuple]) -> str:
    parts, position = [], 0
    for start, end, kind in sorted(spans):
        if start >= position:
            parts.append(f"{text[position:start]}[{kind}]")
        position = max(position, end)
    return "".join(parts) + text[position:]


def test_redacts_nested_adjacent_and_overlapping_spans_in_multibyte_text(corpus, table):
    rng = random.Random(15)
    texts = [
        "".join(rng.choices("a é漢😀\ufeff\ufffe\x00\n", k=30)) for _ in range(300)
    ]
    spans = [
        [(*sorted(rng.sample(range(31), 2)), rng.choice("xy")) for _ in range(n % 5)]
        for n in range(300)
    ]
    actual = dict(
        redact(corpus(*texts), table(FINDINGS_SCHEMA, *enumerate(spans)))
        .select("doc_id", "text")
        .collect()
    )
    assert actual == dict(enumerate(map(hidden, texts, spans)))


def test_null_texts_and_documents_without_findings_are_unchanged(corpus, table):
    findings = table(FINDINGS_SCHEMA, (0, [(0, 1, "x")]), (1, None))
    actual = dict(
        redact(corpus(None, "", "plain"), findings).select("doc_id", "text").collect()
    )
    assert actual == {0: None, 1: "", 2: "plain"}


def test_redacts_long_text_with_many_spans(corpus, table):
    text = "é word and more, " * 100_000
    spans = [(17 * n + 2, 17 * n + 6, "x") for n in range(100_000)]
    assert redact(
        corpus(text), table(FINDINGS_SCHEMA, (0, spans))
    ).first().text == text.replace("word", "[x]")
