"""Harmonic bin packing of tokenized documents into training sequences (Lee and Lee, 1985).

A piece with a length in (capacity / (k + 1), capacity / k] belongs to size class k, and a sequence of that class holds
exactly k pieces. No global sort by length is needed, so each task packs its partition in one pass without a shuffle.
Each class has one open bin, plus a few more only when needed to separate copies of the same document.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tagloom.llm.batches import broadcast, text_slices, use_small_batches
from tagloom.llm.corpus import text_or_empty
from tagloom.llm.tokenizing import CachedWordEncoder, read_vocabulary
from tagloom.scaling.scratch import stored

_ID_BYTES = 4
_SLICE_BYTES = 2 << 20
_PIECES_PER_BATCH = 2_000
_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "token_ids": pa.binary(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "size_class": pa.int32(),
    }
)


class Piece(NamedTuple):
    """A contiguous span of tokens from one document."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    token_ids: bytes

    def part(self, offset: int, length: int) -> "Piece":
        """Return the slice of `length` tokens starting at `offset` within this piece."""
        ids = self.token_ids[offset * _ID_BYTES : (offset + length) * _ID_BYTES]
        return Piece(self.doc_id, self.start + offset, length, self.doc_tokens, ids)


@dataclass(slots=True, eq=False)
class _Bin:
    """A partially filled sequence. `origins` tracks each piece's `(doc_id, start)` to detect duplicates."""

    pieces: list[Piece] = field(default_factory=list)
    origins: set[tuple] = field(default_factory=set)
    tokens: int = 0

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.origins.add((piece.doc_id, piece.start))
        self.tokens += piece.length

    def holds(self, piece: Piece) -> bool:
        return piece.doc_id is not None and (piece.doc_id, piece.start) in self.origins


@dataclass(frozen=True)
class HarmonicPacker:
    """Packs sequences of `capacity` tokens. The last size class, `classes`, holds all short pieces, as many as fit.

    A piece that would leave more than `max_slack` tokens of its slot unused is split to exactly fill a slot of the next
    class. Setting `max_slack` to `capacity` splits only documents longer than a sequence, at the cost of more padding.

    A sequence containing the same text twice would teach a model to copy, so up to `max_open` copies of a document are
    placed in separate sequences. Further copies share those sequences, which bounds task memory and padding.
    """

    capacity: int = 2048
    classes: int = 16
    max_slack: int = 16
    max_open: int = 8

    def __post_init__(self):
        if (
            not 1 <= self.classes <= self.capacity
            or self.max_slack < 0
            or self.max_open < 1
        ):
            raise ValueError(
                "Need 1 <= classes <= capacity, max_slack >= 0 and max_open >= 1."
            )

    def size_class(self, length: int) -> int:
        """Return the number of pieces of this length that fit in a sequence, capped at `classes`."""
        return min(self.capacity // length, self.classes)

    def cut(self, document: Piece) -> Iterator[Piece]:
        """Split a document into pieces that satisfy `capacity` and `max_slack`."""
        offset = 0
        while length := document.length - offset:
            size_class = self.size_class(length)
            if (
                size_class == 0
                or size_class < self.classes
                and self.capacity // size_class - length > self.max_slack
            ):
                length = self.capacity // (size_class + 1)
            yield document.part(offset, length)
            offset += length

    def pack(self, documents: Iterable[Piece]) -> Iterator[tuple[int, list[Piece]]]:
        """Yield `(size_class, pieces)` per sequence. Bins still open at the end are repacked together as class 0."""
        open_bins: dict[int, list[_Bin]] = defaultdict(list)
        for document in documents:
            for piece in self.cut(document):
                size_class = self.size_class(piece.length)
                bins = open_bins[size_class]
                full_bins = [
                    bin_ for bin_ in bins if bin_.tokens + piece.length > self.capacity
                ]
                target_bin = self._place(piece, bins)
                if len(target_bin.pieces) == size_class < self.classes:
                    full_bins.append(target_bin)
                for full_bin in full_bins:
                    bins.remove(full_bin)
                    yield size_class, full_bin.pieces
        remaining_pieces = [
            piece
            for bins in open_bins.values()
            for bin_ in bins
            for piece in bin_.pieces
        ]
        repacked_bins: list[_Bin] = []
        for piece in sorted(remaining_pieces, key=lambda piece: -piece.length):
            self._place(piece, repacked_bins)
        yield from ((0, bin_.pieces) for bin_ in repacked_bins)

    def _place(self, piece: Piece, bins: list[_Bin]) -> _Bin:
        """Add the piece to the first bin that has room and no duplicate of it, and return that bin.

        If there is none, open a new bin, or reuse the first bin with room once `max_open` such bins exist.
        """
        candidate_bins = [
            bin_ for bin_ in bins if bin_.tokens + piece.length <= self.capacity
        ]
        target_bin = next(
            (bin_ for bin_ in candidate_bins if not bin_.holds(piece)), None
        )
        if target_bin is None and len(candidate_bins) >= self.max_open:
            target_bin = candidate_bins[0]
        elif target_bin is None:
            target_bin = _Bin()
            bins.append(target_bin)
        target_bin.add(piece)
        return target_bin


def pack_documents(
    docs: DataFrame,
    packer: HarmonicPacker = HarmonicPacker(),
    tokenizer_file: str | None = None,
    end_id: int = 1,
) -> DataFrame:
    """Tokenize every row, append `end_id` and return one row per packed piece.

    Output columns: `doc_id`; `start`, `length` and `doc_tokens` within the document; `token_ids` as little-endian
    uint32 values; `sequence_id`, the `offset` within that sequence and its `size_class`. Sequence ids are unique but
    not consecutive, and depend on the partitioning of `docs`.

    Every row is packed. Duplicate rows are kept, since a mix repeats documents on purpose, and so are rows with a null
    id. A null or empty text produces only `end_id`, and a long text spans as many sequences as needed. Other columns
    are ignored. An empty input returns no rows.
    """
    use_small_batches(docs.sparkSession)
    # Python workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    encoder = broadcast(
        docs.sparkSession, CachedWordEncoder(read_vocabulary(tokenizer_file))
    )

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
        end_bytes = np.array([end_id], "<u4").tobytes()
        for texts in text_slices(batches, _SLICE_BYTES):
            ids, bounds = encoder.value.encode(texts)
            for doc_id, token_ids in zip(
                texts.rows["doc_id"].to_pylist(),
                np.split(ids, bounds[1:-1]),
                strict=True,
            ):
                yield Piece(
                    doc_id,
                    0,
                    len(token_ids) + 1,
                    len(token_ids) + 1,
                    token_ids.tobytes() + end_bytes,
                )

    def assign_sequences(documents: Iterable[Piece]) -> Iterator[tuple]:
        first_id = TaskContext.get().partitionId() << 32
        for sequence_id, (size_class, pieces) in enumerate(
            packer.pack(documents), first_id
        ):
            offset = 0
            for piece in pieces:
                yield *piece, sequence_id, offset, size_class
                offset += piece.length

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(assign_sequences(tokenize(batches)), _PIECES_PER_BATCH):
            yield pa.record_batch(
                [list(column) for column in zip(*rows, strict=True)],
                schema=_PIECES_SCHEMA,
            )

    texts_df = docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    return texts_df.mapInArrow(pack_partition, from_arrow_schema(_PIECES_SCHEMA))


def assemble_sequences(
    pieces_df: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id`, with `token_ids` padded to `capacity` and `piece_lengths` for attention masks.

    The pieces are materialized first. A packing task retried after an executor failure may read its rows in a
    different order, and sequences from different task attempts must not be mixed.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "token_ids"))
    )
    concatenated = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        concatenated, capacity * _ID_BYTES, F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
    )
    sequences_df = (
        stored(pieces_df).groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    )
    return sequences_df.select(
        "sequence_id",
        padded.alias("token_ids"),
        F.col("pieces.length").alias("piece_lengths"),
    )
