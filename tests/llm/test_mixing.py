"""Test that source mixing meets its word and document targets, samples without bias, and is deterministic."""

import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tagloom.llm import queries
from tagloom.llm.mixing import SamplingUnit, apply_mix, cube_sample, mix_sources
from tests.llm.brute_force import index_by_id, words

SCHEMA = "doc_id bigint, text string, source string"


def make_sized_docs(table, sizes_by_source):
    rows = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    return table(
        SCHEMA,
        *((doc_id, "w " * size, source) for doc_id, (source, size) in enumerate(rows)),
    )


def group_by_source(mix_df) -> dict:
    groups = defaultdict(list)
    for row in index_by_id(mix_df).values():
        groups[row.source].append(row)
    return groups


@given(
    st.lists(st.tuples(st.integers(0, 100), st.integers(0, 500)), max_size=40),
    st.integers(),
)
def test_flight_phase_preserves_totals_and_leaves_at_most_two_fractional_units(
    population, seed
):
    units = list(
        cube_sample(
            (SamplingUnit(percent / 100, size) for percent, size in population),
            random.Random(seed),
            landing=False,
        )
    )
    assert (
        len(units) == len(population)
        and sum(0 < unit.chance < 1 for unit in units) <= 2
    )
    assert sum(unit.chance for unit in units) == pytest.approx(
        sum(percent for percent, _ in population) / 100, abs=1e-6
    )
    assert sum(u.chance * u.size for u in units) == pytest.approx(
        sum(p * size for p, size in population) / 100, abs=1e-3
    )


def test_inclusion_probability_is_independent_of_document_length():
    sizes = [900, 400, 200, 90, 90, 50, 20, 7, 3, 0]
    inclusion_rates = Counter()
    for seed in range(3_000):
        for unit in cube_sample(
            (SamplingUnit(0.3, size, (i,)) for i, size in enumerate(sizes)),
            random.Random(seed),
            False,
        ):
            inclusion_rates[unit.rest] += unit.chance / 3_000
    assert list(inclusion_rates.values()) == pytest.approx([0.3] * len(sizes), abs=0.03)


def test_excess_quota_of_capped_sources_is_redistributed_by_weight(table):
    docs = make_sized_docs(
        table, {"B": [100] * 8, "a": [10], "é": [30, 30], None: [65, 65], "z": [0]}
    )
    targets = {
        source: rows[0].target
        for source, rows in group_by_source(mix_sources(docs)).items()
    }
    # Weights: B 1, a 2, z 3, é 1, null 2. All sources except B are capped at 3x their size, leaving B 400 of 1,000 words.
    assert targets == pytest.approx({"B": 400, "a": 30, "z": 0, "é": 180, None: 390})


def test_explicit_weights_exclude_unlisted_sources(table):
    docs = make_sized_docs(table, {"a": [10] * 10, "b": [10] * 10, None: [10] * 10})
    mix_df = mix_sources(docs, {"a": 3, None: 1}, share=2 / 3)
    assert Counter(row.source for row in apply_mix(docs, mix_df).collect()) == {
        "a": 15,
        None: 5,
    }


def test_source_stays_balanced_across_multiple_block_levels(table):
    rng = random.Random(3)
    docs = make_sized_docs(
        table,
        {
            "hot": [rng.randint(0, 60) for _ in range(900)],
            "rest": [rng.randint(1, 60)] * 500,
        },
    )
    mix_df = mix_sources(docs, block_rows=16)
    for rows in group_by_source(mix_df).values():
        sampling_rate = rows[0].target / rows[0].source_size
        assert abs(sum(row.taken for row in rows) - rows[0].target) <= 30.001
        assert abs(sum(row.copies for row in rows) - sampling_rate * len(rows)) < 2
        assert {row.copies for row in rows} <= {
            int(sampling_rate),
            int(sampling_rate) + 1,
        }
    assert index_by_id(mix_sources(docs.repartition(5), block_rows=16)) == index_by_id(
        mix_df
    )
    assert index_by_id(mix_sources(docs, block_rows=16, seed=1)) != index_by_id(mix_df)


def test_stored_corpus_mix_is_within_half_a_document_of_each_target(
    spark, data_dir, stored_texts
):
    rows_by_source = group_by_source(queries.balanced_mix(spark, data_dir))
    sizes = {row.doc_id: row.size for rows in rows_by_source.values() for row in rows}
    assert sizes == {doc_id: len(words(text)) for doc_id, text in stored_texts.items()}
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted(rows_by_source))}
    for source, rows in rows_by_source.items():
        assert rows[0].target == pytest.approx(
            sum(sizes.values()) * weights[source] / sum(weights.values())
        )
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= max(row.size for row in rows) / 2
        )
