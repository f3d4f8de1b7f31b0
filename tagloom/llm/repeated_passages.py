"""Exact substring deduplication using a sparse suffix array built by distributed merge sort.

Each byte window is identified by its anchor (see `anchors`): the suffix that starts there plus its left context.

1. Anchors with a unique seed cannot share a window with another anchor, so they are filtered out.
2. Each task sorts the remaining suffixes, range-partitions the run on global splitters and front-codes each part.
3. Each range is merged with a loser tree (see `suffix_runs`), yielding its part of the suffix array and the longest
   common prefix (LCP) array. These determine exactly which windows are equal and which occurred first.

All suffixes of a seed go to the same range. To avoid skew, each window of a hot seed is instead sorted as a separate
suffix. This spreads the windows across ranges, and duplicates within a task are resolved before the shuffle.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tagloom.llm.anchors import find_anchors, seed_length
from tagloom.llm.batches import (
    TextBatch,
    binary_array,
    broadcast,
    expand_ranges,
    lengths_to_offsets,
    packed_schema,
    pack_by_bucket,
    run_bounds,
    splitmix64,
    text_slices,
    unpack_records,
    use_small_batches,
    split_by_weight,
)
from tagloom.llm.corpus import documents
from tagloom.llm.crowding import (
    LOCAL_REPEATS_SCHEMA,
    find_hot_keys,
    assign_salted_buckets,
    local_repeats,
)
from tagloom.llm.suffix_runs import (
    as_byte_strings,
    common_prefix_lengths,
    front_code,
    prefix_mask,
    merge_runs,
    read_run,
)
from tagloom.scaling.scratch import stored
from tagloom.scaling.skew import get_shuffle_partitions

_SLICE_BYTES = 4 << 20
_RUN_SUFFIXES = 1 << 16
# Splitters only affect load balancing. As in Spark's range partitioner, they come from a bounded sample.
_SAMPLE_PER_RANGE = 32
_MAX_SAMPLE = 1_000_000

_EXTENT_FIELDS = [
    ("doc_id", "<i8"),
    ("position", "<i4"),
    ("ahead", "<i2"),
    ("behind", "<i2"),
]
_CANDIDATE_DTYPE = np.dtype([*_EXTENT_FIELDS, ("crowded", "?")])
_SEED_DTYPE = np.dtype([*_CANDIDATE_DTYPE.descr, ("seed", "<u4")])
_LOCATED_CANDIDATE_DTYPE = np.dtype([*_CANDIDATE_DTYPE.descr, ("at", "<i8")])
_SUFFIX_DTYPE = np.dtype([*_EXTENT_FIELDS, ("shared", "<i2")])

# Spark uses eight bytes per row field, so each record is packed into one bigint. A negative `ahead` flags a hot seed.
_PACKED_ANCHOR_DTYPE = np.dtype(_EXTENT_FIELDS[1:])
_PACKED_SPAN_DTYPE = np.dtype([("start", "<i4"), ("end", "<i4")])

_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "removed": pa.list_(_SPAN_TYPE),
        "kept": pa.binary(),
    }
)


@dataclass(frozen=True)
class SortLimits:
    """Task sizing options. None of them affects the result.

    Each task checks about `seeds_per_task` seeds for duplicates or merges about `suffixes_per_task` suffixes. A seed is
    hot if it would account for a quarter of either kind of task and has at least `least_crowd` occurrences.
    """

    seeds_per_task: int = 1_000_000
    suffixes_per_task: int = 150_000
    least_crowd: int = 1_000


def remove_repeated_passages(
    docs: DataFrame, length: int = 100, limits: SortLimits = SortLimits()
) -> DataFrame:
    """Remove every byte covered by a substring of `length` UTF-8 bytes that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then start offset. Substrings may overlap but never cross document
    boundaries. Returns one row per document: `doc_id`, `n_bytes`, the maximal `removed` spans as `start` and exclusive
    `end`, and the `kept` bytes. A span boundary may split a multi-byte character.

    Nothing is removed from texts that are null, empty or shorter than `length`. Rows with a null id are dropped, rows
    with the same id are treated as one document, other columns are ignored and an empty corpus returns no rows.
    """
    if not 1 <= length <= 10_000:
        raise ValueError("The length must be between 1 and 10,000 bytes.")
    use_small_batches(docs.sparkSession)
    texts = documents(docs)
    sorter = _SuffixSort(length)
    candidates = stored(_repeated_anchors(texts, length, limits))
    num_docs, num_suffixes = candidates.agg(
        F.count("*"), F.coalesce(F.sum("suffixes"), F.lit(0))
    ).first()
    num_ranges = max(
        math.ceil(num_suffixes / limits.suffixes_per_task),
        get_shuffle_partitions(texts),
    )
    splitters = broadcast(
        docs.sparkSession,
        sorter.splitters(texts, candidates, num_docs, num_suffixes, num_ranges),
    )

    # Both joins are outer joins on the same rows, so the texts are shuffled only once.
    with_anchors = texts.join(candidates.select("doc_id", "anchors"), "doc_id", "left")
    runs = with_anchors.withColumn(
        "text", F.expr("IF(anchors IS NULL, '', text)")
    ).mapInArrow(
        lambda batches: sorter.send_runs(batches, splitters.value),
        f"{packed_schema(_SUFFIX_DTYPE)}, tails binary, contexts binary",
    )
    spans = runs.repartitionById(num_ranges, "bucket").mapInArrow(
        lambda batches: sorter.find_repeats(batches), "doc_id bigint, span bigint"
    )
    spans_by_doc = (
        spans.repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list("span").alias("spans"))
    )
    return texts.join(spans_by_doc, "doc_id", "left").mapInArrow(
        _remove_spans, from_arrow_schema(_RESULT_SCHEMA)
    )


def _repeated_anchors(texts: DataFrame, length: int, limits: SortLimits) -> DataFrame:
    """Return each document's `anchors` with a non-unique seed hash, and the number of `suffixes` they produce."""
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    expected_anchors = 2 * total_bytes // (length - seed_length(length) + 2)
    num_buckets = max(
        math.ceil(expected_anchors / limits.seeds_per_task),
        get_shuffle_partitions(texts),
    )
    hot_threshold = max(
        min(expected_anchors // num_buckets, limits.suffixes_per_task) // 4,
        limits.least_crowd,
    )

    def count_seeds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text_batch in text_slices(batches, _SLICE_BYTES):
            anchors = find_anchors(text_batch, length)
            yield pa.record_batch(
                local_repeats(anchors["seed"], text_batch.doc_ids[anchors["row"]])
            )

    hot_seeds = broadcast(
        texts.sparkSession,
        find_hot_keys(
            texts.mapInArrow(count_seeds, LOCAL_REPEATS_SCHEMA), hot_threshold
        ),
    )

    def bucket_by_seed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text_batch in text_slices(batches, _SLICE_BYTES):
            anchors = find_anchors(text_batch, length)
            doc_ids = text_batch.doc_ids[anchors["row"]]
            is_hot = hot_seeds.value.places(anchors["seed"]) >= 0
            bucket_ids = assign_salted_buckets(
                anchors["seed"], doc_ids, is_hot, num_buckets
            )
            extent = {
                name: anchors[name] for name in ("position", "ahead", "behind", "seed")
            }
            yield pack_by_bucket(
                _SEED_DTYPE, bucket_ids, doc_id=doc_ids, crowded=is_hot, **extent
            )

    def drop_unique_seeds(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fields = dict(
            zip(_SEED_DTYPE.names, unpack_records(_SEED_DTYPE, batches), strict=True)
        )
        _, inverse, counts = np.unique(
            fields.pop("seed"), return_inverse=True, return_counts=True
        )
        is_repeated = (counts[inverse] > 1) | fields["crowded"]
        doc_ids, position, ahead, behind, is_hot = (
            values[is_repeated] for values in fields.values()
        )
        anchors = np.rec.fromarrays(
            [position, np.where(is_hot, -ahead, ahead), behind], _PACKED_ANCHOR_DTYPE
        )
        suffix_counts = np.where(is_hot, ahead + behind - length + 1, 1)
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "anchor": anchors.view(np.int64),
                "suffixes": suffix_counts,
            }
        )

    seeds = texts.mapInArrow(
        bucket_by_seed, packed_schema(_SEED_DTYPE)
    ).repartitionById(num_buckets, "bucket")
    candidates = seeds.mapInArrow(
        drop_unique_seeds, "doc_id bigint, anchor bigint, suffixes short"
    )
    # A document's anchors are spread across tasks, so map-side aggregation would not help.
    by_document = candidates.repartition("doc_id").groupBy("doc_id")
    return by_document.agg(
        F.collect_list("anchor").alias("anchors"), F.sum("suffixes").alias("suffixes")
    )


class _Slice:
    """A batch of texts and their candidate anchors. Each anchor's `at` field is its byte offset in the batch."""

    def __init__(self, texts: TextBatch, length: int):
        self.length = length
        anchor_lists = texts.rows["anchors"]
        row_indices = np.repeat(
            np.arange(len(anchor_lists)),
            anchor_lists.value_lengths().fill_null(0).to_numpy(),
        )
        self.anchors = np.empty(len(row_indices), _LOCATED_CANDIDATE_DTYPE)
        packed = anchor_lists.flatten().to_numpy().view(_PACKED_ANCHOR_DTYPE)
        self.anchors[list(_PACKED_ANCHOR_DTYPE.names)] = packed
        self.anchors["ahead"], self.anchors["crowded"] = (
            np.abs(packed["ahead"]),
            packed["ahead"] < 0,
        )
        self.anchors["doc_id"] = texts.doc_ids[row_indices]
        self.anchors["at"] = texts.bounds[row_indices] + self.anchors["position"]
        self._windows = sliding_window_view(np.pad(texts.data, length), length)

    def suffixes(self, anchors: np.ndarray) -> np.ndarray:
        """Return the bytes from each anchor to the end of its last window, zero-padded."""
        return self._windows[anchors["at"] + self.length] * prefix_mask(
            anchors["ahead"], self.length
        )

    def contexts(self, anchors: np.ndarray) -> np.ndarray:
        """Return each anchor's left context back to the start of its first window, reversed and zero-padded."""
        return self._windows[anchors["at"]][:, ::-1] * prefix_mask(
            anchors["behind"], self.length
        )

    def range_keys(self, anchors: np.ndarray) -> np.ndarray:
        """Return each suffix's range partition key: its seed, or the whole window if the seed is hot."""
        key_lengths = np.where(
            anchors["crowded"], self.length, seed_length(self.length)
        )
        return as_byte_strings(
            self._windows[anchors["at"] + self.length]
            * prefix_mask(key_lengths, self.length)
        )

    def spelled_out(self, anchors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the anchors in chunks, expanding each hot anchor into one anchor at the start of each of its windows."""
        counts = np.where(
            anchors["crowded"],
            anchors["ahead"] + anchors["behind"] - self.length + 1,
            1,
        )
        for start, end in split_by_weight(counts, _RUN_SUFFIXES):
            chunk = np.repeat(anchors[start:end], counts[start:end])
            shifts = (
                expand_ranges(-anchors["behind"][start:end], counts[start:end])
                * chunk["crowded"]
            )
            chunk["position"] += shifts
            chunk["at"] += shifts
            chunk["ahead"][chunk["crowded"]], chunk["behind"][chunk["crowded"]] = (
                self.length,
                0,
            )
            yield chunk

    def in_order(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate anchors by content. Return the first occurrences sorted by suffix, and the duplicates."""
        anchors = anchors[np.lexsort((anchors["position"], anchors["doc_id"]))]
        extent = (
            np.stack([anchors["ahead"], anchors["behind"]], axis=1)
            .astype(">i2")
            .view(np.uint8)
        )
        keys = as_byte_strings(
            np.hstack([self.suffixes(anchors), extent, self.contexts(anchors)])
        )
        order = np.argsort(keys, kind="stable")
        first_indices = run_bounds(keys[order])[:-1]
        return anchors[order[first_indices]], anchors[np.delete(order, first_indices)]


@dataclass(frozen=True)
class _SuffixSort:
    length: int

    def splitters(
        self,
        texts: DataFrame,
        candidates: DataFrame,
        num_docs: int,
        num_suffixes: int,
        num_ranges: int,
    ) -> np.ndarray:
        """Sample boundary keys that split the suffixes of `num_docs` candidate documents into balanced ranges."""
        sample_size = min(_SAMPLE_PER_RANGE * num_ranges, _MAX_SAMPLE)
        doc_stride = max(num_docs // sample_size, 1)
        suffix_stride = max(num_suffixes // (sample_size * doc_stride), 1)

        def sample_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for text_batch in text_slices(batches, _SLICE_BYTES):
                text_slice = _Slice(text_batch, self.length)
                for anchors in text_slice.spelled_out(text_slice.anchors):
                    hashes = splitmix64(
                        splitmix64(anchors["doc_id"]).view(np.int64)
                        ^ anchors["position"]
                    )
                    keys = text_slice.range_keys(anchors[hashes % suffix_stride == 0])
                    yield pa.record_batch({"key": pa.array(keys.tolist(), pa.binary())})

        is_sampled = F.pmod(F.xxhash64("doc_id"), F.lit(doc_stride)) == 0
        sample = (
            texts.where(is_sampled)
            .join(candidates.where(is_sampled), "doc_id")
            .mapInArrow(sample_keys, "key binary")
        )
        keys = np.sort(np.array(sample.toArrow()["key"].to_pylist(), f"S{self.length}"))
        return (
            np.unique(keys[np.arange(1, num_ranges) * len(keys) // num_ranges])
            if len(keys)
            else keys
        )

    def send_runs(
        self, batches: Iterable[pa.RecordBatch], splitters: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Sort a task's suffixes into runs of bounded length and partition each run by range."""
        for text_batch in text_slices(batches, _SLICE_BYTES):
            text_slice = _Slice(text_batch, self.length)
            for start in range(0, len(text_slice.anchors), _RUN_SUFFIXES):
                distinct_anchors, duplicates = text_slice.in_order(
                    text_slice.anchors[start : start + _RUN_SUFFIXES]
                )
                yield self._coded(
                    text_slice,
                    distinct_anchors[~distinct_anchors["crowded"]],
                    splitters,
                )
                yield self._settled(duplicates, len(splitters) + 1)
                for windows in text_slice.spelled_out(
                    distinct_anchors[distinct_anchors["crowded"]]
                ):
                    distinct_windows, duplicates = text_slice.in_order(windows)
                    yield self._coded(text_slice, distinct_windows, splitters)
                    yield self._settled(duplicates, len(splitters) + 1)

    def _coded(
        self, text_slice: _Slice, anchors: np.ndarray, splitters: np.ndarray
    ) -> pa.RecordBatch:
        """Encode sorted anchors as one front-coded run per range."""
        range_ids = np.searchsorted(splitters, text_slice.range_keys(anchors))
        anchors, range_ids = anchors[np.argsort(range_ids, kind="stable")], np.sort(
            range_ids
        )
        bounds = run_bounds(range_ids)
        lcps, tails = front_code(
            text_slice.suffixes(anchors), anchors["ahead"], bounds[:-1]
        )
        contexts = text_slice.contexts(anchors)[
            prefix_mask(anchors["behind"], self.length)
        ]
        runs = pack_by_bucket(
            _SUFFIX_DTYPE,
            range_ids,
            shared=lcps,
            **{name: anchors[name] for name, _ in _EXTENT_FIELDS},
        )
        runs = runs.append_column(
            "tails",
            binary_array(tails, lengths_to_offsets(anchors["ahead"] - lcps)[bounds]),
        )
        return runs.append_column(
            "contexts",
            binary_array(contexts, lengths_to_offsets(anchors["behind"])[bounds]),
        )

    def _settled(self, anchors: np.ndarray, num_ranges: int) -> pa.RecordBatch:
        """Pack known duplicates without their bytes. They need no comparison, so any range can process them."""
        extent = {name: anchors[name] for name, _ in _EXTENT_FIELDS}
        rows = pack_by_bucket(
            _SUFFIX_DTYPE,
            splitmix64(anchors["doc_id"]) % num_ranges,
            shared=anchors["ahead"],
            **extent,
        )
        nulls = pa.nulls(len(rows), pa.binary())
        return rows.append_column("tails", nulls).append_column("contexts", nulls)

    def find_repeats(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Merge the runs of one range and yield the byte span covered by each anchor's duplicate windows."""
        run_batches = []
        for batch in batches:
            doc_ids, position, ahead, behind, _ = unpack_records(
                _SUFFIX_DTYPE, [batch.filter(batch["tails"].is_null())]
            )
            yield _pack_spans(doc_ids, position - behind, position + ahead)
            run_batches.append(batch.filter(batch["tails"].is_valid()))
        doc_ids, position, ahead, behind, _ = unpack_records(_SUFFIX_DTYPE, run_batches)
        rows = [
            row
            for batch in run_batches
            for row in batch.select(
                ["shared", "ahead", "tails", "contexts"]
            ).to_pylist()
        ]
        runs = [
            read_run(
                _unpack_int16(row["shared"]), _unpack_int16(row["ahead"]), row["tails"]
            )
            for row in rows
        ]
        run_ids, suffix_lcps = np.fromiter(
            merge_runs(runs), np.dtype((np.int64, 2)), len(doc_ids)
        ).T
        suffix_rank = np.argsort(run_ids, kind="stable")

        contexts = np.zeros((len(doc_ids), self.length), np.uint8)
        contexts[prefix_mask(behind, self.length)] = np.frombuffer(
            b"".join(row["contexts"] for row in rows), np.uint8
        )
        context_order = np.argsort(as_byte_strings(contexts))
        context_rank = np.argsort(context_order)
        context_lcps = common_prefix_lengths(contexts[context_order])

        # Two windows that start `offset` bytes before their anchors are equal if their left contexts match for
        # `offset` bytes and their suffixes match for the rest of the window.
        corpus_order = np.lexsort((position, doc_ids))
        min_offset = self.length - ahead[corpus_order]
        max_offset = behind[corpus_order]
        min_dup_offset = np.full(len(doc_ids), self.length)
        max_dup_offset = np.full(len(doc_ids), -1)
        for offset in range(behind.max(initial=-1) + 1):
            active = corpus_order[(min_offset <= offset) & (offset <= max_offset)]
            suffix_group = np.cumsum(suffix_lcps < self.length - offset)[
                suffix_rank[active]
            ]
            context_group = np.cumsum(context_lcps < offset)[context_rank[active]]
            duplicates = np.delete(
                active,
                np.unique(
                    suffix_group * (len(doc_ids) + 1) + context_group, return_index=True
                )[1],
            )
            min_dup_offset[duplicates], max_dup_offset[duplicates] = (
                np.minimum(min_dup_offset[duplicates], offset),
                offset,
            )
        is_dup = max_dup_offset >= 0
        yield _pack_spans(
            doc_ids[is_dup],
            (position - max_dup_offset)[is_dup],
            (position - min_dup_offset + self.length)[is_dup],
        )


def _unpack_int16(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<i2").tolist()


def _pack_spans(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "span": np.rec.fromarrays([starts, ends], _PACKED_SPAN_DTYPE).view(
                np.int64
            ),
        }
    )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for text_batch in text_slices(batches, _SLICE_BYTES):
        span_lists = text_batch.rows["spans"]
        bounds = lengths_to_offsets(span_lists.value_lengths().fill_null(0).to_numpy())
        spans = span_lists.flatten().to_numpy().view(_PACKED_SPAN_DTYPE).tolist()
        rows = []
        for i, doc_id in enumerate(text_batch.doc_ids.tolist()):
            text = text_batch.data[text_batch.bounds[i] : text_batch.bounds[i + 1]]
            removed_spans, kept_segments, cursor = [], [], 0
            for start, end in sorted(spans[bounds[i] : bounds[i + 1]]):
                if start > cursor or not removed_spans:
                    kept_segments.append(text[cursor:start])
                    removed_spans.append({"start": start})
                removed_spans[-1]["end"] = cursor = max(end, cursor)
            kept_segments.append(text[cursor:])
            rows.append(
                {
                    "doc_id": doc_id,
                    "n_bytes": len(text),
                    "removed": removed_spans,
                    "kept": b"".join(kept_segments),
                }
            )
        yield pa.RecordBatch.from_pylist(rows, _RESULT_SCHEMA)
