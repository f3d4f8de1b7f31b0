"""Test that every operator and stage handles empty tables, null ids, duplicate ids and conflicting column names."""

import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tagloom.llm.corpus import deduplicate_by_id
from tagloom.llm.exact_dedup import find_exact_copies
from tagloom.llm.jaccard_join import link_near_copies
from tagloom.llm.mixing import mix_sources
from tagloom.llm.packing import pack_documents
from tagloom.llm.personal_data import find_personal_data
from tagloom.llm.quality import judge_quality
from tagloom.llm.repeated_passages import remove_repeated_passages
from tagloom.llm.secret_scan import find_secrets
from tagloom.llm.sharding import write_shards
from tests.llm.brute_force import index_by_id, generate_text
from tests.llm.conftest import SCHEMA

NATIVE_OPERATORS = {
    "exact copies": find_exact_copies,
    "quality": judge_quality,
    "personal data": find_personal_data,
    "secrets": find_secrets,
    "shards": lambda docs: write_shards(docs, 3).select(
        "doc_id", "text", "shard", "slot"
    ),
}
PER_DOCUMENT_OPERATORS = NATIVE_OPERATORS | {
    "mix": mix_sources,
    "near copies": link_near_copies,
    "passages": remove_repeated_passages,
}
CONFLICTING_COLUMNS = "count key size kept copies bucket block shard slot spans start kind words chosen document component_id a.b"

_rng = random.Random(13)
_first = generate_text(_rng, 80)
_second = generate_text(_rng, 70)
BASE_ROWS = [
    (1, _first, "en", "web"),
    (2, _second, None, None),
    (3, None, "en", "web"),
    (4, "", "en", "web"),
]
BASE_ROWS += [(5, _first, "en", "web")]
DUPLICATE_AND_NULL_ID_ROWS = [
    BASE_ROWS[0],
    (2, "~ a later text", "de", "web"),
    (2, None, None, None),
    (None, "no id", "en", "web"),
]


@pytest.fixture(scope="module")
def messy(table):
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMNS.split()} | {
        "lookup": F.create_map(F.lit(1), F.lit(2))
    }
    return table(SCHEMA, *DUPLICATE_AND_NULL_ID_ROWS, *BASE_ROWS).withColumns(
        extra_columns
    )


def test_deduplicate_by_id_keeps_min_text(messy):
    assert sorted(row[:4] for row in deduplicate_by_id(messy).collect()) == BASE_ROWS


@pytest.mark.parametrize("name", PER_DOCUMENT_OPERATORS)
def test_ignores_duplicate_ids_null_ids_and_extra_columns(table, messy, name):
    result_df = PER_DOCUMENT_OPERATORS[name](messy)
    actual = index_by_id(result_df)
    assert sorted(actual) == [1, 2, 3, 4, 5]
    assert actual == index_by_id(
        PER_DOCUMENT_OPERATORS[name](table(SCHEMA, *BASE_ROWS))
    )
    forbidden_plan_nodes = (
        "Cartesian|NestedLoop|BatchEvalPython"
        + "|Python|Pandas|Arrow" * (name in NATIVE_OPERATORS)
    )
    assert not re.search(
        forbidden_plan_nodes, result_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("name", [*PER_DOCUMENT_OPERATORS, "packing"])
def test_empty_corpus_returns_no_rows(table, name):
    assert (
        PER_DOCUMENT_OPERATORS.get(name, pack_documents)(table(SCHEMA)).collect() == []
    )


@pytest.mark.parametrize(
    "name, kept",
    [
        ("quality_rules", [1, 2, 5]),
        ("exact_dedup", [1, 2, 3]),
        ("jaccard_join", [1, 2, 3, 4]),
    ],
)
def test_filter_stage_preserves_columns_and_deduplicates_ids(spark, messy, name, kept):
    result_df = dict(corpus_pipeline.STAGES)[name](spark, messy, "unused")
    assert result_df.columns == messy.columns
    assert index_by_id(result_df) == {
        doc_id: row
        for doc_id, row in index_by_id(deduplicate_by_id(messy)).items()
        if doc_id in kept
    }


def test_mix_and_pack_stages_handle_messy_rows(spark, messy):
    mixed_df = corpus_pipeline.mix(spark, messy, "unused")
    rows = mixed_df.collect()
    originals = index_by_id(deduplicate_by_id(messy))
    assert (
        mixed_df.columns == messy.columns
        and rows
        and all(row == originals[row.doc_id] for row in rows)
    )
    first_chunks = (
        corpus_pipeline.pack(spark, mixed_df, "unused").where("start = 0").collect()
    )
    assert sorted(row.doc_id for row in first_chunks) == sorted(
        row.doc_id for row in rows
    )
