"""Exact deduplication using content-defined chunking.

Each text is stripped of whitespace and split at boundaries chosen by a rolling hash. Every distinct
chunk gets an id made of its digest and a variant number that resolves hash collisions. A text's
recipe is its ordered list of chunk ids, so equal recipes imply equal texts regardless of the hash
function. Chunk contents are shuffled once for comparison; later stages shuffle only recipes.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    lit,
    posexplode,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from newsdesk.llm.batches import (
    to_binary_array,
    select_id_and_text,
    lengths_to_offsets,
    segment_positions,
    slice_text_batches,
)
from newsdesk.llm.survivors import select_retained_rows, text_key
from newsdesk.operators.groups import with_group_stats
from newsdesk.scratch import materialize

WHITE_SPACE = b" \t\n\x0b\x0c\r"

_CHUNK_SCHEMA = (
    "doc_id bigint, text_key bigint, characters bigint, text_sha256 string, "
    "position bigint, content binary"
)
_WINDOW_BYTES = 8
_WINDOW_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk sizes in bytes. Lowering `digest_bits` increases runtime but never changes results."""

    smallest: int = 512
    mean_gap: int = 2_048
    largest: int = 16_384
    digest_bits: int = 64


def find_exact_duplicates(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Group documents whose texts are identical after removing ASCII whitespace.

    For each row, returns `doc_id`, `keep_id` (the id of the retained row), `group_size`, `kept`,
    `text_sha256` (the hash of the text without whitespace) and `text_key`. The row with the most
    characters is retained, with ties broken by smallest id.

    Null, empty and blank texts are duplicates of each other. Repeated rows also count as
    duplicates, so each group has exactly one kept row. Rows with a null id are dropped, other
    columns are ignored, and empty input returns no rows. Very long texts just have longer recipes.
    """
    recipes = materialize(build_chunk_recipes(docs, config))
    # Read the materialized recipes twice so that a skewed duplicate group spreads over many tasks.
    grouped = with_group_stats(
        recipes,
        "recipe",
        spread_by="doc_id",
        group_size=(F.sum, "repeats"),
        best=(F.min, struct((-col("characters")).alias("shortfall"), "doc_id")),
    )
    exploded = grouped.withColumn("repeat", explode(sequence(lit(1), "repeats")))
    return exploded.selectExpr(
        "doc_id",
        "best.doc_id AS keep_id",
        "group_size",
        "repeat = 1 AND doc_id = best.doc_id AND characters = -best.shortfall AS kept",
        "text_sha256",
        "text_key",
    )


def drop_exact_duplicates(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return the row that `find_exact_duplicates` retains for each group, with all columns."""
    return select_retained_rows(
        docs, find_exact_duplicates(docs, config).filter("kept")
    )


def build_chunk_dictionary(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return the bytewise-distinct chunks as `digest`, zero-based `variant` and `content`."""
    by_digest = (
        _chunk_documents(docs, config)
        .groupBy("digest")
        .agg(collect_set("content").alias("all"))
    )
    return by_digest.select(
        "digest", posexplode(sort_array("all")).alias("variant", "content")
    )


def build_chunk_recipes(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return each document's `recipe`: the ordered chunk ids of its text without whitespace.

    The other columns are `doc_id`, `characters`, `text_sha256`, `text_key` and `repeats`, the
    number of input rows that the output row represents.
    """
    # Nearly every chunk is variant 0, so join only the rest, materialized so Spark knows the size.
    collisions = materialize(build_chunk_dictionary(docs, config).filter("variant > 0"))
    chunks = _chunk_documents(docs, config).join(
        collisions, ["digest", "content"], "left"
    )
    chunk_id = struct("digest", coalesce("variant", lit(0)).alias("variant")).alias(
        "chunk"
    )
    return chunks.groupBy("doc_id", "characters", "text_sha256").agg(
        sort_array(collect_set(struct("position", chunk_id)))["chunk"].alias("recipe"),
        count_if(col("position") == 0).alias("repeats"),
        F.min("text_key").alias("text_key"),
    )


def find_chunk_boundaries(
    data: bytes, offsets: np.ndarray, config: ChunkingConfig
) -> list[list[int]]:
    """Return the chunk start offsets of each text in `data`. An empty text has one empty chunk."""
    padded = bytes(_WINDOW_BYTES) + data
    windows = np.ndarray(len(data), "<u8", padded, strides=(1,))
    hashes = windows * np.uint64(_WINDOW_MULTIPLIER)
    candidates = np.flatnonzero(hashes >= np.uint64(2**64 - 2**64 // config.mean_gap))
    # The first eligible window lies entirely within its text, so adjacent texts have no effect.
    min_size = max(config.smallest, _WINDOW_BYTES)
    boundaries_by_text = []
    candidate_offsets = np.searchsorted(candidates, offsets).tolist()
    for (start, end), (first, last) in zip(
        pairwise(offsets.tolist()), pairwise(candidate_offsets)
    ):
        boundaries = [start]
        for candidate in [*candidates[first:last].tolist(), end]:
            boundaries += range(
                boundaries[-1] + config.largest, candidate, config.largest
            )
            if candidate < end and candidate - boundaries[-1] >= min_size:
                boundaries.append(candidate)
        boundaries_by_text.append(boundaries)
    return boundaries_by_text


def _chunk_documents(docs: DataFrame, config: ChunkingConfig) -> DataFrame:
    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            raw_texts = batch["text"].cast(pa.large_binary()).to_pylist()
            texts = [text.translate(None, WHITE_SPACE) for text in raw_texts]
            data = b"".join(texts)
            boundaries = find_chunk_boundaries(
                data, lengths_to_offsets(list(map(len, texts))), config
            )
            row_indices, positions = segment_positions(list(map(len, boundaries)))
            chunk_offsets = np.concatenate([*boundaries, [len(data)]])
            checksums = pa.array([hashlib.sha256(text).hexdigest() for text in texts])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "text_key": batch["text_key"].take(row_indices),
                    "characters": pc.utf8_length(batch["text"])
                    .cast(pa.int64())
                    .take(row_indices),
                    "text_sha256": checksums.take(row_indices),
                    "position": positions,
                    "content": to_binary_array(
                        np.frombuffer(data, np.uint8), chunk_offsets
                    ),
                }
            )

    keyed_docs = (
        select_id_and_text(docs).filter("doc_id IS NOT NULL").select("*", text_key())
    )
    chunks = keyed_docs.mapInArrow(chunk_batches, _CHUNK_SCHEMA)
    digest = shiftrightunsigned(xxhash64("content"), 64 - config.digest_bits)
    return chunks.withColumn("digest", digest)
