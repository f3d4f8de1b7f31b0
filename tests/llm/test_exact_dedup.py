"""Test that the hash index matches a dict-based reference, regardless of bucket splits and hash collisions."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from tagloom.llm.exact_dedup import Directory, HashIndex, find_exact_copies
from tests.llm.brute_force import index_by_id, generate_text


def expected(texts) -> dict[int, tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in enumerate(texts):
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return {
        doc_id: (
            doc_id,
            ids[0],
            len(ids),
            doc_id == ids[0],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    }


def test_directory_doubles_only_when_splitting_single_slot_bucket():
    directory = Directory().split({0}).split({1})
    assert (directory.depth, directory.slots) == (2, (0, 0, 1, 2))
    assert directory.split({0}).slots == (0, 1, 2, 3)
    assert directory.split({2}).slots == (0, 0, 0, 0, 1, 1, 2, 3)


@pytest.mark.parametrize("settings", [{}, {"key_bits": 3}, {"bucket_bytes": 4_000}])
def test_duplicate_groups_match_reference(corpus, odd_texts, settings):
    rng = random.Random(2)
    texts = [
        *odd_texts,
        *(generate_text(rng, 8) for _ in range(60)),
        *["a  hot\ttext"] * 70,
        "a hot text",
        *odd_texts,
    ]
    actual = index_by_id(find_exact_copies(corpus(*texts), **settings))
    assert {doc_id: tuple(row) for doc_id, row in actual.items()} == expected(texts)


def test_index_stores_each_text_once_in_its_assigned_bucket(spark, corpus, tmp_path):
    texts = [f"text {i % 200:031}" for i in range(300)]
    find_exact_copies(corpus(*texts), str(tmp_path / "index"), bucket_bytes=4_000)
    index = HashIndex(spark, str(tmp_path / "index"))
    slots = index_by_id(index.read("directory"), "slot")
    depth = len(slots).bit_length() - 1
    entries = index.read("buckets").collect()
    bytes_by_bucket = defaultdict(int)
    for entry in entries:
        assert slots[entry.key % 2**64 >> (64 - depth)].bucket == entry.bucket
        bytes_by_bucket[entry.bucket] += 100 * entry.group_size
    assert len(entries) == 200 and depth >= 3 and max(bytes_by_bucket.values()) <= 4_000
    assert max(slot.local_depth for slot in slots.values()) == depth
