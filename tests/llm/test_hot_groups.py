"""Data skew tests: a source or duplicate group with a third of the rows is spread across tasks without AQE."""

import random

import pytest
from pyspark.sql import functions as F

from tagloom.llm.components import connected_components
from tagloom.llm.exact_dedup import find_exact_copies
from tagloom.llm.jaccard_join import JoinLimits, link_near_copies
from tagloom.llm.mixing import mix_sources
from tagloom.llm.quality import judge_quality
from tagloom.scaling import bounded
from tagloom.scaling.scratch import stored
from tests.builders import collect_rows
from tests.llm.brute_force import index_by_id, edited, generate_text
from tests.llm.conftest import SCHEMA

HOT_DOC_IDS = range(100)
OPERATORS = {
    "exact copies": find_exact_copies,
    "near copies": lambda docs: link_near_copies(docs, limits=JoinLimits(block_sets=4)),
    "quality": lambda docs: judge_quality(docs).withColumn(
        "distance", F.round("distance", 3)
    ),
    "mix": lambda docs: mix_sources(docs, block_rows=16),
}


@pytest.fixture
def docs(session):
    rng = random.Random(16)
    rows = [(generate_text(rng, 60), "hot")] * len(HOT_DOC_IDS) + [
        (generate_text(rng, 60), f"site {n % 30}") for n in range(180)
    ]
    original = generate_text(rng, 200)
    rows += [(edited(rng, original, 1), None) for _ in range(20)]
    rows_with_ids = (
        (doc_id, text, "en", source) for doc_id, (text, source) in enumerate(rows)
    )
    return stored(
        bounded.create_local_df(session, rows_with_ids, SCHEMA).repartition(4)
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_disabling_broadcast_preserves_result_and_splits_hot_group(
    docs, name, monkeypatch
):
    broadcast_result = index_by_id(OPERATORS[name](docs))
    monkeypatch.setattr(bounded, "MAX_BROADCAST_KEYS", -1)
    rows = OPERATORS[name](docs).withColumn("task", F.spark_partition_id()).collect()
    assert sorted(row[:-1] for row in rows) == sorted(broadcast_result.values())
    assert len({row.task for row in rows if row.doc_id in HOT_DOC_IDS}) > 1


def test_star_graph_with_attached_chain_forms_one_component(session):
    edges_df = session.range(1, 2_010, 1, 4).selectExpr(
        "id AS a", "IF(id < 2000, 2000, id + 1) AS b"
    )
    assert collect_rows(connected_components(edges_df), "component_id") == {(1,): 2_010}
