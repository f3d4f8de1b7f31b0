"""Certain spans are exact, and the weakly supervised classifier adds the right ones. All personal data is made up."""

import hashlib
import random

import numpy as np
import pytest

from tagloom.llm import queries
from tagloom.llm.personal_data import (
    find_personal_data,
    train_span_classifier,
    label_candidates,
)
from tagloom.llm.spans import redact
from tagloom.llm.weak_supervision import estimate_reliabilities, fit_logistic
from tests.llm.brute_force import index_by_id, find_high_confidence_pii, generate_text

# Synthetic sentences. Pipes delimit the expected PII span, if any.
PII_SAMPLES = [
    "please call |(415) 555-2671| today",
    "fax: |212-555-0188|",
    "her ssn is |523-41-8876|.",
    "Dear |Maria Okonkwo|, welcome",
    "we met Dr. |Zuberi Quandt| there",
    "signed |Peter Vance|",
    "pay to iban |DE89 3704 0044 0532 0130 00| soon",
    "she lives at |221 Marlow Street| now",
    "my card |4111 1111 1111 1112| was refused",
]
NON_PII_SAMPLES = [
    "the General Public License applies",
    "visit New York in May",
    "order 123-456-7890 has shipped",
    "isbn 978-3-16-148410-0",
    "about 1 200 000 000 people",
    "upgrade to version 1.300.2.7",
    "part 000-12-3456",
    "Quick Brown foxes",
]


def generate_labeled_texts(seed: int, count: int) -> list[tuple[str, list[str]]]:
    rng = random.Random(seed)
    samples = rng.choices(PII_SAMPLES + NON_PII_SAMPLES, k=count)
    return [
        (
            f"{generate_text(rng, 9)}.\n{line.replace('|', '')}\n{generate_text(rng, 9)}",
            line.split("|")[1:2],
        )
        for line in samples
    ]


def test_high_confidence_spans_match_reference_regexes(corpus, odd_texts):
    rng = random.Random(8)
    fragments = [
        "@",
        ".",
        "-",
        " ",
        "+",
        "(",
        "_",
        "a",
        "😀",
        "1",
        "25",
        "256",
        "007",
        "4111111111111111",
        "b.c",
        "9.9",
    ]
    texts = [text and text[:3_000] for text in odd_texts]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.1.1.1",
        "0000255.1.1.1",
        "+1 (555) 555-5657 1.1.1.1",
    ]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(1_500)
    ]
    rows = index_by_id(find_personal_data(corpus(*texts)))
    for doc_id, text in enumerate(texts):
        assert [
            span[:3] for span in rows[doc_id].spans if span.certain
        ] == find_high_confidence_pii(text), text


def test_long_repetitive_inputs_do_not_overflow_or_take_quadratic_time(corpus):
    texts = [
        "1 " * 200_000,
        "a" * 400_000 + " @",
        "a@" + "b." * 200_000 + "c",
        "7" * 400_000,
        "x@y.z " * 20_000,
    ]
    rows = index_by_id(find_personal_data(corpus(*texts)))
    assert [len(rows[doc_id].spans) for doc_id in range(5)] == [0, 0, 1, 0, 20_000]


def test_expectation_maximisation_recovers_reliabilities_and_outperforms_majority_vote():
    rng = np.random.default_rng(9)
    true_reliabilities = np.array([0.95, 0.85, 0.62, 0.6, 0.6])
    true_labels = rng.choice([-1, 1], (20_000, 1))
    votes = (
        true_labels
        * np.where(rng.random((20_000, 5)) < true_reliabilities, 1, -1)
        * (rng.random((20_000, 5)) < 0.8)
    )
    reliabilities, labels = estimate_reliabilities(votes[:10_000], np.ones(10_000))
    assert reliabilities == pytest.approx(true_reliabilities, abs=0.03)
    weights = fit_logistic(votes[:10_000].astype(float), labels, np.ones(10_000))
    holdout_agreement = (votes * true_labels)[10_000:]
    assert (
        np.mean(np.sign(holdout_agreement @ weights))
        > np.mean(np.sign(holdout_agreement.sum(axis=1))) + 0.05
    )


def test_weakly_supervised_classifier_generalises_to_holdout_documents(corpus):
    classifier = train_span_classifier(
        label_candidates(corpus(*(text for text, _ in generate_labeled_texts(10, 300))))
    )
    holdout = generate_labeled_texts(11, 150)
    rows = index_by_id(
        find_personal_data(corpus(*(text for text, _ in holdout)), classifier)
    )
    for doc_id, (text, expected) in enumerate(holdout):
        assert [
            text[span.start : span.end] for span in rows[doc_id].spans
        ] == expected, text


def test_redaction_merges_overlapping_spans(corpus):
    docs = corpus(
        "😀 write to kim@example.com or +41111111111111 11.", None, "nothing here"
    )
    redacted = index_by_id(redact(docs, find_personal_data(docs)))
    assert [redacted[doc_id].text for doc_id in range(3)] == [
        "😀 write to [email] or +[card].",
        None,
        "nothing here",
    ]
    assert list(redacted[0].asDict()) == docs.columns


def test_stored_corpus_has_expected_high_confidence_spans_and_none_in_clean_texts(
    spark, data_dir, stored_texts
):
    rows = index_by_id(queries.personal_data(spark, data_dir))
    for doc_id, text in stored_texts.items():
        spans, row = find_high_confidence_pii(text), rows[doc_id]
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert row.spans.startswith(",".join(formatted_spans))
        assert not row.spans or any(char.isdigit() for char in text)
