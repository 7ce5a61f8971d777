"""Helpers for processing Arrow batches inside tasks, in small slices to bound memory usage."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

SLICE_BYTES = 1 << 20

_HASH_BATCH_SIZE = 1 << 15

T = TypeVar("T")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and a sanitized, non-null `text`."""
    return docs.select(
        col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with replacement characters."""
    return coalesce(make_valid_utf8(text), lit(""))


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap `func` in an Arrow UDF that passes it slices of sanitized, non-null texts."""

    @arrow_udf(return_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with _release_unused_memory():
            for texts in batches:
                slices = (
                    texts[start:end]
                    for start, end in spans(to_bytes_and_offsets(texts)[1])
                )
                yield pa.concat_arrays(list(map(func, slices)))

    return lambda text: apply(sanitize_text(text))


def slice_text_batches(
    batches: Iterator[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about `size` bytes of `text`."""
    with _release_unused_memory():
        for batch in batches:
            for start, end in spans(to_bytes_and_offsets(batch["text"])[1], size):
                yield batch.slice(start, end - start)


def spans(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Group consecutive items, given by their offsets, into ranges of about `size` elements."""
    starts = np.flatnonzero(np.diff(offsets[:-1] // size, prepend=-1))
    return pairwise([*starts.tolist(), len(offsets) - 1])


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a view of a string or binary array's bytes, and its zero-based value offsets."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    is_large_type = values.type in (pa.large_string(), pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64 if is_large_type else np.int32)
    offsets = offsets[values.offset : values.offset + len(values) + 1].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """View the segments of `data` as a binary array. `offsets` are in elements, not bytes."""
    byte_offsets = (offsets * data.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets, from 0 to the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_positions(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and position within it, given the segment lengths."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - lengths_to_offsets(lengths)[segment_ids],
    )


def hash_segments(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte segment. Segments must be non-empty."""
    sums = np.empty(len(offsets) - 1, np.uint64)
    for start, end in spans(offsets, _HASH_BATCH_SIZE):
        bounds = offsets[start : end + 1] - offsets[start]
        chunk = data[offsets[start] : offsets[end]]
        positions = np.arange(len(chunk)) - np.repeat(bounds[:-1], np.diff(bounds))
        # Each byte contributes a pseudorandom term derived from its value and position.
        terms = splitmix64_mix((positions << 8 | chunk).view(np.uint64))
        sums[start:end] = np.add.reduceat(terms, bounds[:-1])
    return splitmix64_mix(sums)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in (30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB):
        values ^= values >> shift
        values *= np.uint64(multiplier)
    values ^= values >> 31
    return values


def cache_per_worker(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Return a getter that builds its value once per Python worker, shared by a stage's tasks.

    A worker caches a broadcast value for as long as its tasks use it, and then frees it.
    """
    broadcast = spark.sparkContext.broadcast({"build": cloudpickle.dumps(factory)})

    def get_or_create() -> T:
        state = broadcast.value
        if "value" not in state:
            state["value"] = cloudpickle.loads(state["build"])()
        return state["value"]

    return get_or_create


@contextmanager
def _release_unused_memory() -> Iterator[None]:
    """Release unused memory before and after a task so reused workers do not stay at peak usage."""
    pools = pa.default_memory_pool(), pa.system_memory_pool()
    for pool in pools:
        pool.release_unused()
    yield
    for pool in pools:
        pool.release_unused()
