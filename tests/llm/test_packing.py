"""Tests that sequence packing preserves all tokens, respects size classes and adds little padding."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tagloom.llm import queries
from tagloom.llm.batches import text_slices
from tagloom.llm.packing import (
    HarmonicPacker,
    Piece,
    assemble_sequences,
    pack_documents,
)
from tagloom.llm.tokenizing import CachedWordEncoder, read_vocabulary


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_str(read_vocabulary())


@pytest.fixture(scope="module")
def encoder() -> CachedWordEncoder:
    return CachedWordEncoder(read_vocabulary())


def encode_text(tokenizer: Tokenizer, text: str | None) -> np.ndarray:
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    )


def group_rows(rows, group_key: str, sort_key: str) -> dict:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[sort_key]):
        groups[row[group_key]].append(row)
    return groups


FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "a",
    "é",
    "漢",
    "😀",
    "'s",
    "'",
    "7",
    ".",
    " ",
    "　",
    "\x85",
    "<|endoftext|>",
]
FRAGMENTS += ["×", "÷", "Z", "[", "@", "`", "{", "ll", ".\n", "\r", "\x1c"]


@settings(max_examples=1_000, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    (text_slice,) = text_slices([pa.record_batch({"text": texts})], 1 << 20)
    ids, bounds = encoder.encode(text_slice)
    assert [token_ids.tolist() for token_ids in np.split(ids, bounds[1:-1])] == [
        encode_text(tokenizer, t)[:-1].tolist() for t in texts
    ]


@given(
    st.lists(st.integers(1, 300), max_size=80), st.integers(1, 9), st.integers(0, 64)
)
def test_size_class_determines_piece_count_and_length_range(
    lengths, num_classes, slack
):
    packer = HarmonicPacker(64, num_classes, slack)
    bins = list(
        packer.pack(
            Piece(doc_id, 0, length, length, b"")
            for doc_id, length in enumerate(lengths)
        )
    )
    assert sum(piece.length for _, pieces in bins for piece in pieces) == sum(lengths)
    for size_class, pieces in bins:
        assert 0 < sum(piece.length for piece in pieces) <= 64
        if 0 < size_class < num_classes:
            assert [64 // piece.length for piece in pieces] == [size_class] * size_class


@given(
    st.lists(st.tuples(st.integers(1, 150), st.integers(1, 3)), max_size=40),
    st.randoms(),
    st.booleans(),
)
def test_duplicate_documents_are_packed_into_different_sequences(
    lengths_and_copies, rng, shuffle_rows
):
    packer = HarmonicPacker(64, 6, 2, max_open=3)
    rows = [
        Piece(n, 0, length, length, b"")
        for n, (length, _) in enumerate(lengths_and_copies)
    ]
    rows = [
        row for row, (_, copies) in zip(rows, lengths_and_copies) for _ in range(copies)
    ]
    if shuffle_rows:
        rng.shuffle(rows)
    bins = list(packer.pack(rows))
    packed = Counter(piece for _, pieces in bins for piece in pieces)
    assert packed == Counter(piece for row in rows for piece in packer.cut(row))
    for size_class, pieces in bins:
        assert (
            len(set(pieces)) == len(pieces)
            and sum(piece.length for piece in pieces) <= 64
        )
        assert size_class in (0, 6, len(pieces))


@pytest.mark.parametrize("length", [1, 16, 32])
def test_heavily_duplicated_document_still_fills_sequences(length):
    bins = list(
        HarmonicPacker(64, 6, 2, max_open=3).pack(
            [Piece(7, 0, length, length, b"")] * 6_400
        )
    )
    assert (
        sum(len(pieces) for _, pieces in bins) == 6_400
        and len(bins) <= 100 * length + 3
    )


def test_maximum_slack_splits_only_at_sequence_length():
    packer = HarmonicPacker(100, 4, max_slack=100)
    assert [piece.length for piece in packer.cut(Piece(0, 0, 260, 260, b""))] == [
        100,
        100,
        60,
    ]
    assert [
        piece.length
        for piece in HarmonicPacker(100, 4, 5).cut(Piece(0, 0, 260, 260, b""))
    ] == [100, 100, 50, 10]


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_edge_case_texts_round_trip_through_packing(corpus, odd_texts, file):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    pieces = pack_documents(
        corpus(*odd_texts), HarmonicPacker(128, 6, 2), path
    ).checkpoint()
    assembled = assemble_sequences(pieces, 128).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.token_ids, "<u4") for row in assembled
    }
    assert {len(ids) for ids in sequences.values()} == {128}
    by_document = group_rows(pieces.collect(), "doc_id", "start")
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in enumerate(odd_texts):
        parts = [
            sequences[row.sequence_id][row.offset : row.offset + row.length]
            for row in by_document[doc_id]
        ]
        assert np.array_equal(np.concatenate(parts), encode_text(tokenizer, text))


def test_packs_duplicate_rows_and_null_ids(table):
    docs = table("doc_id bigint, text string", (1, "twice"), (1, "twice"), (None, None))
    assert sorted(
        pack_documents(docs).select("doc_id", "length").fillna(-1).collect()
    ) == [(-1, 1), (1, 3), (1, 3)]


def test_stored_corpus_is_fully_packed_with_little_padding(
    spark, data_dir, stored_texts, tokenizer
):
    rows = queries.harmonic_packing(spark, data_dir).collect()
    by_document = group_rows(rows, "doc_id", "start")
    for doc_id, text in stored_texts.items():
        ids, position = encode_text(tokenizer, text), 0
        for row in by_document[doc_id]:
            assert (row.start, row.doc_tokens) == (position, len(ids))
            assert row.ids_crc32 == zlib.crc32(
                ids[position : (position := position + row.length)].tobytes()
            )
        assert position == len(ids)
    sequences = group_rows(rows, "sequence_id", "offset")
    for pieces in sequences.values():
        ends = np.cumsum([row.length for row in pieces]).tolist()
        assert [row.offset for row in pieces] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert sum(row.length for row in rows) > 0.98 * 2048 * len(sequences)
