"""Helpers for processing text as byte arrays in a task and packing small records to cut per-row shuffle overhead."""

import pickle
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


class TextBatch(NamedTuple):
    """A batch of rows with their texts in one buffer. The text of row `i` is `data[bounds[i]:bounds[i + 1]]`."""

    rows: pa.RecordBatch
    data: np.ndarray
    bounds: np.ndarray

    @property
    def doc_ids(self) -> np.ndarray:
        """The document ID of each row."""
        return self.rows["doc_id"].to_numpy()


class _WithCode:
    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size with its class definition, so executors do not need the class installed."""
    return spark.sparkContext.broadcast(_WithCode(value))


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless already configured, since both the JVM and Python hold copies of a batch."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "4m")


def text_slices(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[TextBatch]:
    """Split batches with non-null `text` into slices of about `target_bytes` to bound a task's memory usage."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch["text"].cast(pa.large_binary())
        _, offsets_buffer, data_buffer = texts.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        data = np.frombuffer(data_buffer or b"", np.uint8)
        for start, end in split_by_weight(np.diff(offsets), target_bytes):
            bounds = offsets[start : end + 1]
            yield TextBatch(
                batch.slice(start, end - start),
                data[bounds[0] : bounds[-1]],
                bounds - bounds[0],
            )
        pa.default_memory_pool().release_unused()


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges, each with a total weight below `limit` when its last item is excluded."""
    return pairwise(run_bounds(lengths_to_offsets(weights)[:-1] // limit).tolist())


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert the lengths of consecutive slices to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers to well-distributed unsigned values using the SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def packed_schema(record: np.dtype) -> str:
    """Return the Spark schema of the `pack_by_bucket` output for the given record dtype."""
    return ", ".join(["bucket int", *(f"{name} binary" for name in record.names)])


def pack_by_bucket(
    record: np.dtype, bucket: np.ndarray, **fields: np.ndarray
) -> pa.RecordBatch:
    """Pack records into one row per destination bucket, with one binary value per field."""
    order = np.argsort(
        bucket.astype(np.min_scalar_type(bucket.max(initial=0))), kind="stable"
    )
    bounds = run_bounds(bucket[order])
    columns = {"bucket": pa.array(bucket[order[bounds[:-1]]].astype(np.int32))}
    for name in record.names:
        values = fields[name].astype(record[name], copy=False)[order]
        columns[name] = binary_array(values, bounds)
    return pa.record_batch(columns)


def unpack_records(
    record: np.dtype, batches: Iterable[pa.RecordBatch]
) -> list[np.ndarray]:
    """Unpack batches produced by `pack_by_bucket` into one array per field."""
    buffers = {name: bytearray() for name in record.names}
    for batch in batches:
        for name, buffer in buffers.items():
            buffer += b"".join(batch[name].to_pylist())
    return [np.frombuffer(buffer, record[name]) for name, buffer in buffers.items()]


def binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Wrap consecutive slices of `values` in a zero-copy Arrow binary array."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(values)],
    )
