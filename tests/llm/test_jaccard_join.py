"""Test that the prefix-tree join finds exactly the same links as a brute-force all-pairs comparison."""

import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagloom.llm import queries
from tagloom.llm.components import connected_components
from tagloom.llm.jaccard_join import JoinLimits, link_near_copies
from tagloom.llm.prefix_tree import PrefixTree
from tests.llm.brute_force import (
    index_by_id,
    edited,
    find_near_duplicates,
    generate_text,
)

SETS = st.lists(st.frozensets(st.integers(0, 11), min_size=1), min_size=1, max_size=12)
SMALL_TASK_LIMITS = JoinLimits(shingles_per_task=20_000, crowded=20, block_sets=6)


@pytest.fixture(scope="module")
def families(odd_texts) -> list[str | None]:
    """Return variants above and below the threshold, an edit chain, a large cluster and texts sharing only a template."""
    rng = random.Random(6)
    texts = [*odd_texts, *odd_texts, edited(rng, odd_texts[-1], 100)]
    for _ in range(12):
        original = generate_text(rng, rng.randint(20, 200))
        texts += [
            original,
            original.upper(),
            *(edited(rng, original, rng.randint(1, 5)) for _ in range(4)),
        ]
    texts.append(generate_text(rng, 100))
    for _ in range(25):
        texts.append(edited(rng, texts[-1], 2))
    cluster_base = generate_text(rng, 120)
    template = generate_text(rng, 90)
    texts += [edited(rng, cluster_base, rng.randint(0, 3)) for _ in range(90)]
    texts += [f"{template} {generate_text(rng, rng.randint(5, 20))}" for _ in range(50)]
    rng.shuffle(texts)
    return texts


@settings(deadline=None, max_examples=300)
@given(SETS, SETS, st.sampled_from([Fraction(1, 3), Fraction(4, 5), Fraction(1)]))
def test_prefix_tree_finds_each_similar_pair_once(indexed_sets, probe_sets, threshold):
    def encode_sets(sets):
        return [np.array(sorted(elements)) for elements in sets], np.array(
            [len(elements) for elements in sets]
        )

    matches = PrefixTree(*encode_sets(indexed_sets)).search(
        *encode_sets(probe_sets),
        threshold,
        lambda _, candidates: np.ones(len(candidates), bool),
    )
    assert sorted(
        (set_id, probe_id) for set_id, probe_ids in matches for probe_id in probe_ids
    ) == [
        (i, j)
        for i, a in enumerate(indexed_sets)
        for j, b in enumerate(probe_sets)
        if len(a & b) >= threshold * len(a | b)
    ]


@pytest.mark.parametrize("limits", [JoinLimits(), SMALL_TASK_LIMITS])
def test_components_match_brute_force(corpus, families, limits):
    expected = find_near_duplicates(dict(enumerate(families)), Fraction(4, 5), 5)
    actual = index_by_id(link_near_copies(corpus(*families), limits=limits))
    assert {doc_id: row[1:] for doc_id, row in actual.items()} == {
        doc_id: row[:2] for doc_id, row in expected.items()
    }


def test_link_counts_match_brute_force(corpus, families):
    actual = index_by_id(
        link_near_copies(
            corpus(*families),
            0.7,
            3,
            count_links=True,
            limits=JoinLimits(block_sets=30),
        )
    )
    expected = find_near_duplicates(dict(enumerate(families)), Fraction(7, 10), 3)
    assert {doc_id: row[1:] for doc_id, row in actual.items()} == expected


def test_similarity_threshold_is_inclusive(corpus):
    actual = index_by_id(
        link_near_copies(
            corpus(
                "a b c d e f g h",
                "A b c d e f g h i",
                "q r s t u v w",
                "q r s t u v w x",
            )
        )
    )
    assert [tuple(actual[doc_id]) for doc_id in range(4)] == [
        (0, 4, 0),
        (1, 5, 0),
        (2, 3, 2),
        (3, 4, 3),
    ]


def test_chain_and_star_components_are_labeled_with_min_id(table):
    edges = [(node, node + 1) for node in range(-5, 60)] + [
        (500, node) for node in range(100, 140)
    ]
    labels = dict(
        connected_components(table("a bigint, b bigint", *edges, (7, 7))).collect()
    )
    assert labels == dict.fromkeys(range(-5, 61), -5) | dict.fromkeys(
        [500, *range(100, 140)], 100
    )


def test_stored_corpus_components_match_brute_force(spark, data_dir, stored_texts):
    expected = find_near_duplicates(stored_texts, Fraction(4, 5), 5)
    actual = index_by_id(queries.near_copies(spark, data_dir))
    assert {doc_id: row[1:] for doc_id, row in actual.items()} == {
        doc_id: row[:2] for doc_id, row in expected.items()
    }
