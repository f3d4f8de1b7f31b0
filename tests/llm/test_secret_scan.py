"""Tests that trigram prefiltering adds no false negatives to secret scanning. All credentials are synthetic."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagloom.llm import queries
from tagloom.llm.secret_scan import (
    FORMAT_RULES,
    GENERIC_RULES,
    RULES,
    Rule,
    find_secrets,
)
from tagloom.llm.spans import redact
from tagloom.llm.trigram_index import TrigramIndex
from tagloom.llm.trigram_query import MATCH_ALL, Query, build_trigram_query
from tests.llm.brute_force import index_by_id, find_generic_secrets

TEXTS = st.lists(
    st.sampled_from(["a", "b", "B", "c", "abc", "cab", "é", " "]), max_size=7
).map("".join)
PATTERNS = st.recursive(
    st.sampled_from(
        ["a", "B", "abc", "cab", "[ab]", "[^a]", ".", "é", r"\b", "(?i:bc)"]
    ),
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.tuples(inner, inner).map("(?:{0[0]}|{0[1]})".format),
        st.tuples(inner, st.sampled_from(["?", "*", "+", "{2}", "{4}", "{1,3}"])).map(
            "({0[0]}){0[1]}".format
        ),
    ),
    max_leaves=6,
)


def matches_query(query: Query | str, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(term, text) for term in query.terms
    )


@settings(max_examples=500, deadline=None)
@given(PATTERNS, st.lists(TEXTS))
def test_trigram_query_has_no_false_negatives(pattern, texts):
    query = build_trigram_query(pattern)
    assert all(matches_query(query, text) for text in texts if re.search(pattern, text))


def test_trigram_queries_are_as_selective_as_literals_allow():
    assert build_trigram_query("AKIA[A-Z0-9]+") == Query(
        True, frozenset({"aki", "kia"})
    )
    query = build_trigram_query("api_?key *=|token")
    assert [
        matches_query(query, text)
        for text in ("APIKEY", "api_key", "a token", "api key", "toke")
    ] == [1, 1, 1, 0, 0]
    assert [
        kind
        for kind, rule in RULES.items()
        if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


@pytest.mark.parametrize(
    "pattern", ["ab", "abc|.", "(abc)?x", r"\p{Lu}abc", "[a[b]]cde", r"\Qa.c\E"]
)
def test_patterns_without_required_trigrams_fall_back_to_full_scan(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


def test_generic_secret_spans_match_full_scan(corpus, odd_texts):
    rng = random.Random(12)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "apikey",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "x",
    ]
    fragments += ["AKIA", "QX7Z" * 2, "0af3" * 4]
    texts = [
        *odd_texts,
        "secret: token: abcdefghij",
        "toKen=abcdefghij",
        "İİİ passwd=12345678",
    ]
    texts += ["." * offset + "AKIAQX7ZQX7ZQX7Z" for offset in range(4_092, 4_098)]
    texts += ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(800)]
    rows = index_by_id(find_secrets(corpus(*texts), GENERIC_RULES))
    for doc_id, text in enumerate(texts):
        assert list(map(tuple, rows[doc_id].spans)) == find_generic_secrets(text), text


def test_detects_each_known_credential_format(corpus):
    samples = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----",
        "github_token": "ghp_" + "Z" * 36,
        "slack_token": "xoxb-" + "Z" * 12,
        "google_key": "AIza" + "Z" * 35,
        "stripe_key": "sk_live_" + "Z" * 16,
        "web_token": f"eyJ{'Z' * 9}.eyJ{'Z' * 9}.ZZZ",
        "bearer_token": "Authorization: Bearer " + "Z" * 20,
        "url_password": "://user:madeup@",
    }
    rows = index_by_id(
        find_secrets(corpus(*(f"see {sample} here" for sample in samples.values())))
    )
    assert samples.keys() == FORMAT_RULES.keys()
    for doc_id, (kind, sample) in enumerate(samples.items()):
        assert list(map(tuple, rows[doc_id].spans)) == [(kind, 4, 4 + len(sample))]


def test_redacts_entire_private_key(corpus):
    # Synthetic test data; the body is not a real key.
    begin = "-----BEGIN RSA PRIVATE KEY-----"
    end = "-----END RSA PRIVATE KEY-----"
    line = "Made+Up/" * 8
    encryption_headers = [
        "Proc-Type: 4,ENCRYPTED",
        "DEK-Info: AES-128-CBC,0123456789ABCDEF",
        "",
    ]
    keys = [
        line_end.join([begin, *headers, line, line, "ZZ==", *footer])
        for line_end in ("\n", "\r\n", "\\n", "\n    ", "\n> ")
        for headers in ([], encryption_headers)
        for footer in ([end], [])
    ]
    keys += [begin, f"{begin} {line} ZZ== {end}", f"{begin}{line}{end}"]
    keys += ["\n".join([begin, *[line] * 20_000, *footer]) for footer in ([end], [])]
    docs = corpus(*(f"First {key}\nand then {key}\nand no more." for key in keys))
    redacted = [row.text for row in redact(docs, find_secrets(docs)).collect()]
    assert redacted.count(
        "First [private_key]\nand then [private_key]\nand no more."
    ) == len(keys)


def test_index_prunes_candidates_and_is_reusable_with_new_rules(table):
    docs = table(
        "doc_id bigint, text string",
        (-1, "pin 1234"),
        (63, "PIN"),
        (64, "pi in"),
        (2**62, "a pin 77"),
    )
    index = TrigramIndex.build(docs)
    assert dict(index.candidates({"pins": build_trigram_query("pin ")}).collect()) == {
        -1: -(2**63),
        2**56: 1,
    }
    rows = index_by_id(find_secrets(docs, {"pin": Rule("pin ([0-9]+)", 1, 4)}, index))
    assert {doc_id: len(row.spans) for doc_id, row in rows.items()} == {
        -1: 1,
        63: 0,
        64: 0,
        2**62: 0,
    }


def test_stored_corpus_matches_full_scan(spark, data_dir, stored_texts):
    rows = index_by_id(queries.secrets(spark, data_dir))
    for doc_id, text in stored_texts.items():
        spans = find_generic_secrets(text)
        formatted_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in GENERIC_RULES]
        assert rows[doc_id] == (
            doc_id,
            *counts,
            hashlib.sha256(formatted_spans.encode()).hexdigest(),
            formatted_spans,
        )
