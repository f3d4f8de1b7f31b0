"""Tests that sharding writes each document exactly once to balanced shards, in a reproducible random order."""

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagloom.llm import queries
from tagloom.llm.sharding import fisher_yates_position, write_shards
from tests.llm.brute_force import index_by_id


def assert_balanced_and_contiguous(rows, num_shards):
    counts = Counter(row.shard for row in rows)
    assert {(row.shard, row.slot) for row in rows} == {
        (s, slot) for s in range(num_shards) for slot in range(counts[s])
    }
    assert max(counts.values()) - min(counts[shard] for shard in range(num_shards)) <= 1


def test_positions_match_in_place_fisher_yates_shuffle(spark):
    swap_index_col = F.pmod(F.xxhash64(F.lit(7), "id"), F.col("id") + 1)
    rows = (
        spark.range(200)
        .select(
            "id",
            swap_index_col,
            fisher_yates_position(F.col("id"), F.lit(200), F.lit(7)),
        )
        .collect()
    )
    shuffled = list(range(200))
    for step, swap_index, _ in rows:
        shuffled[step], shuffled[swap_index] = shuffled[swap_index], shuffled[step]
    assert [shuffled[position] for _, _, position in rows] == list(range(200))


def test_bucket_permutations_are_uniformly_distributed(spark):
    positions = [
        fisher_yates_position(F.lit(item), F.lit(3), F.col("id")) for item in range(3)
    ]
    permutation_counts = (
        spark.range(12_000).groupBy(F.array(*positions)).count().collect()
    )
    assert [row["count"] for row in permutation_counts] == pytest.approx(
        [2_000] * 6, rel=0.08
    )


@pytest.mark.parametrize("shards", [1, 5, 40])
def test_edge_case_texts_round_trip_through_shards(corpus, odd_texts, shards):
    rows = index_by_id(write_shards(corpus(*odd_texts), shards, bucket_rows=4))
    assert [rows[doc_id].text for doc_id in sorted(rows)] == odd_texts
    assert_balanced_and_contiguous(rows.values(), shards)


def test_shuffle_order_depends_on_seed_not_id_order_or_partitioning(corpus, tmp_path):
    docs = corpus(*["equal"] * 1_001)
    rows = index_by_id(write_shards(docs, 7, str(tmp_path / "shards"), bucket_rows=50))
    assert_balanced_and_contiguous(rows.values(), 7)
    assert {path.name for path in (tmp_path / "shards").glob("shard=*")} == {
        f"shard={shard}" for shard in range(7)
    }
    order = np.array(
        sorted(rows, key=lambda doc_id: (rows[doc_id].shard, rows[doc_id].slot))
    )
    assert (
        abs(np.corrcoef(order, np.arange(1_001))[0, 1]) < 0.1
        and 0.45 < np.mean(np.diff(order) > 0) < 0.55
    )
    assert index_by_id(write_shards(docs.repartition(3), 7, bucket_rows=50)) == rows
    assert index_by_id(write_shards(docs, 7, seed=1, bucket_rows=50)) != rows


def test_sharding_preserves_stored_corpus(spark, data_dir, stored_texts):
    rows = index_by_id(queries.shuffled_shards(spark, data_dir))
    assert_balanced_and_contiguous(rows.values(), 40)
    expected = {
        doc_id: (len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in stored_texts.items()
    }
    assert {
        doc_id: (row.size, row.text_crc32) for doc_id, row in rows.items()
    } == expected
