"""Tests that suffix-sort deduplication removes the same bytes as a brute-force sliding-window scan."""

import hashlib
import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagloom.llm import queries
from tagloom.llm.repeated_passages import SortLimits, remove_repeated_passages
from tagloom.llm.suffix_runs import front_code, merge_runs, read_run
from tests.llm.brute_force import (
    index_by_id,
    edited,
    generate_text,
    deduplicate_passages,
)

STRINGS = st.lists(st.sampled_from([0, 1, 255]), max_size=6).map(bytes)


def make_front_coded_run(strings: list[bytes]):
    rows = np.array(
        [list(string.ljust(6, b"\0")) for string in strings], np.uint8
    ).reshape(-1, 6)
    lengths = np.array([len(string) for string in strings], int)
    prefix_lengths, suffixes = front_code(rows, lengths, np.arange(len(strings))[:1])
    return read_run(prefix_lengths.tolist(), lengths.tolist(), suffixes.tobytes())


def assert_matches_brute_force(docs, texts, length, limits):
    rows = index_by_id(remove_repeated_passages(docs, length, limits))
    actual = {
        doc_id: (list(map(tuple, row.removed)), bytes(row.kept))
        for doc_id, row in rows.items()
    }
    assert actual == deduplicate_passages(dict(enumerate(texts)), length)


@settings(max_examples=300)
@given(st.lists(st.lists(STRINGS, max_size=8).map(sorted), max_size=7))
def test_loser_tree_merge_yields_sorted_order_and_common_prefix_lengths(runs):
    readers = [iter(run) for run in runs]
    merged = []
    previous = b""
    for run_index, prefix_length in merge_runs(
        [make_front_coded_run(run) for run in runs]
    ):
        merged.append(string := next(readers[run_index]))
        assert prefix_length == len(commonprefix([previous, string]))
        previous = string
    assert merged == sorted(string for run in runs for string in run)


@pytest.mark.parametrize(
    "limits", [SortLimits(), SortLimits(400, 9_000, least_crowd=3)]
)
def test_duplicates_shared_passages_and_edge_cases_match_brute_force(
    corpus, odd_texts, limits
):
    rng = random.Random(7)
    original = generate_text(rng, 300)
    passage = generate_text(rng, 30)
    line = generate_text(rng, 13)
    texts = [
        *odd_texts,
        original,
        original,
        *(edited(rng, original, 8) for _ in range(6)),
        f"{passage} and {passage}",
    ]
    texts += [
        f"{generate_text(rng, 20)} {passage} {generate_text(rng, 5)}" for _ in range(10)
    ]
    texts += [
        f"{generate_text(rng, 3)} {line} {generate_text(rng, 3)}" for _ in range(400)
    ]
    texts += [
        "q" + "é" * 49,
        "q" + "é" * 49,
        "é" * 50,
        "é" * 50,
        "ab" * 51,
        "\0" * 150,
        odd_texts[-1][32_700:32_900],
    ]
    rng.shuffle(texts)
    assert_matches_brute_force(corpus(*texts), texts, 100, limits)


@pytest.mark.parametrize("length", [1, 12, 25])
def test_binary_alphabet_texts_match_brute_force(corpus, length):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices("a\0", [3, 1], k=rng.randint(0, 150))) for _ in range(120)
    ]
    assert_matches_brute_force(
        corpus(*texts), texts, length, SortLimits(2_000, 1_200, 3)
    )


def test_stored_corpus_matches_brute_force(spark, data_dir, stored_texts):
    rows = index_by_id(queries.repeated_passages(spark, data_dir))
    for doc_id, (removed_spans, retained_bytes) in deduplicate_passages(
        stored_texts, 100
    ).items():
        size = len(stored_texts[doc_id].encode())
        assert rows.pop(doc_id) == (
            doc_id,
            size,
            size - len(retained_bytes),
            len(removed_spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
    assert not rows
