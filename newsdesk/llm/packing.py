"""Pack documents into as few fixed-length training sequences as possible.

Pieces are hash-partitioned into shards. Each shard is optimised by an island-model grouping
genetic algorithm, with one Spark group per island. Between epochs, a shuffle migrates each island's
best packing to the next island in the ring. The search uses only lengths, never tokens. It
concentrates each shard's unused capacity in one sequence; those sequences are packed recursively.
"""

import math
import random
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    pmod,
    raise_error,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from newsdesk.llm.batches import (
    to_binary_array,
    select_id_and_text,
    segment_positions,
    slice_text_batches,
)
from newsdesk.llm.grouping_search import BinPacking
from newsdesk.llm.tokens import broadcast_encoder
from newsdesk.scratch import materialize

_INDIVIDUAL_SCHEMA = (
    "shard bigint, island bigint, cost double, emptiest_bin bigint, emptiest_load bigint, "
    "sizes array<int>, bins array<int>, offsets array<int>"
)


@dataclass(frozen=True)
class SearchConfig:
    """Hyperparameters for the genetic search."""

    pieces_per_shard: int = 4_096
    islands: int = 3
    population: int = 4
    epochs: int = 2
    children_per_epoch: int = 24
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.pieces_per_shard - 1, self.islands, self.population, self.epochs)
            < 1
        ):
            raise ValueError(
                "a search needs two pieces a shard, an island, a member and an epoch"
            )


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each full text, append `end_id` and split only those longer than `capacity`.

    Returns `doc_id`, the 0-based `piece` index, its `start` in the document, `length` and `ids` as
    little-endian uint32 values. Null or empty text produces one piece containing only `end_id`.
    Duplicate rows and rows with a null id are processed normally. Other columns are ignored.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            ids, offsets = encoder().encode_documents(batch["text"], end_id)
            rows, piece_indices = segment_positions(-(-np.diff(offsets) // capacity))
            bounds = np.append(offsets[rows] + piece_indices * capacity, len(ids))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": np.diff(bounds),
                    "ids": to_binary_array(ids, bounds),
                }
            )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return select_id_and_text(docs).mapInArrow(tokenize_and_split, schema)


def pack_pieces(
    pieces: DataFrame, capacity: int, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset`, filling each sequence contiguously from 0.

    Requires `doc_id`, `piece` and a `length` from 1 to `capacity`; any other length raises an
    error. Other columns are preserved, but existing `sequence_id` and `offset` are overwritten. All
    rows are assigned, including duplicates and null ids, and empty input produces empty output.
    Pieces of equal length are ordered by id, so the result does not depend on partitioning.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    num_shards = max(1, math.ceil(pieces.count() / config.pieces_per_shard))
    is_valid_length = col("length").between(1, capacity)
    length_error = raise_error(f"the length of a piece must be from 1 to {capacity}")
    sharded = pieces.select(
        pmod(xxhash64("doc_id", "piece"), num_shards).alias("shard"),
        when(is_valid_length, col("length"))
        .otherwise(length_error)
        .cast("int")
        .alias("size"),
        struct("*").alias("row"),
    )
    sizes = sharded.groupBy("shard").agg(
        sort_array(collect_list("size"), False).alias("sizes")
    )

    longest_first = Window.partitionBy("shard").orderBy(
        desc("size"), "row.doc_id", "row.piece"
    )
    ranked = sharded.withColumn("item", row_number().over(longest_first) - 1)
    packings = _find_best_packings(sizes, num_shards, capacity, config)
    sequence_id = expr(f"bigint(bins[item]) * {num_shards} + shard")
    offset = expr("bigint(offsets[item])")
    if num_shards > 1:
        packings = materialize(packings)
        emptiest_bins = packings.selectExpr(
            "shard AS doc_id", "0 AS piece", "emptiest_load AS length"
        )
        repacked = pack_pieces(emptiest_bins, capacity, config).withColumnRenamed(
            "doc_id", "shard"
        )
        packings = packings.join(repacked, "shard")
        is_repacked = expr("bins[item] = emptiest_bin")
        sequence_id = when(is_repacked, 2 * col("sequence_id") + 1).otherwise(
            2 * sequence_id
        )
        offset += when(is_repacked, col("offset")).otherwise(0)
    assigned = ranked.join(packings, "shard")
    return assigned.select(
        "row.*", sequence_id.alias("sequence_id"), offset.alias("offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate pieces into rows of `sequence_id`, `doc_ids`, `lengths` and packed `ids`."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
            "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
        )
    )


def _find_best_packings(
    sizes: DataFrame, num_shards: int, capacity: int, config: SearchConfig
) -> DataFrame:
    """Return the item `bins` and `offsets` of the lowest-cost packing found for each shard."""
    max_partitions = int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    individuals = sizes.selectExpr(
        "*",
        f"explode(sequence(0L, {config.islands - 1}L)) AS island",
        "CAST(NULL AS array<int>) AS bins",
    )
    for epoch in range(config.epochs):
        # Rows are small but expensive to process, so set the partition count explicitly.
        islands = individuals.repartition(
            min(max_partitions, num_shards * config.islands), "shard", "island"
        )
        evolve = _make_epoch_function(epoch, capacity, config)
        individuals = islands.groupBy("shard", "island").applyInArrow(
            evolve, _INDIVIDUAL_SCHEMA
        )
    best = F.min(struct("cost", "bins", "offsets", "emptiest_bin", "emptiest_load"))
    return (
        individuals.groupBy("shard").agg(best.alias("best")).select("shard", "best.*")
    )


def _make_epoch_function(
    epoch: int, capacity: int, config: SearchConfig
) -> Callable[[pa.Table], pa.Table]:
    """Build a function that evolves an island and migrates a copy of its elite to the next one."""

    def evolve(individuals: pa.Table) -> pa.Table:
        shard = individuals["shard"][0].as_py()
        island = individuals["island"][0].as_py()
        problem = BinPacking(individuals["sizes"][0].values, capacity)
        rng = random.Random(f"{config.seed} {shard} {island} {epoch}")
        # Sort so that task retries produce the same offspring regardless of input row order.
        population = [
            np.array(bins)
            for bins in sorted(individuals["bins"].drop_null().to_pylist())
        ]
        population = population or problem.first_population(config.population, rng)
        elite, *others = problem.evolve(
            population, config.population, config.children_per_epoch, rng
        )
        assignments = [(island, elite)]
        if epoch + 1 < config.epochs:
            assignments += [
                ((island + 1) % config.islands, elite),
                *((island, p) for p in others),
            ]
        return pa.Table.from_pylist(
            [
                {
                    "shard": shard,
                    "island": target_island,
                    "cost": problem.cost(packing),
                    "emptiest_bin": problem.loads(packing).argmin(),
                    "emptiest_load": problem.loads(packing).min(),
                    "sizes": problem.sizes.astype(np.int32),
                    "bins": packing.astype(np.int32),
                    "offsets": problem.offsets(packing).astype(np.int32),
                }
                for target_island, packing in assignments
            ]
        )

    return evolve
