"""On-disk storage for a corpus's token ids, with per-shard grammar compression and random access.

A store is a directory with two Parquet tables. `shards` has one row per run of whole documents,
holding their ids, lengths and the Re-Pair grammar of their tokens as bit-packed arrays. The shards
of one range partition form a part, and `parts` records each part's start offset in the corpus.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    concat,
    count,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from newsdesk.llm.batches import (
    to_binary_array,
    select_id_and_text,
    lengths_to_offsets,
    slice_text_batches,
)
from newsdesk.llm.grammar import Grammar, compress
from newsdesk.llm.tokens import ID_TYPE, broadcast_encoder

SHARD_TEXT_BYTES = 2 << 20
POSITIONS_PER_BLOCK = 1 << 20
SPANS_PER_READ = 10_000

_SHARD_SCHEMA = (
    "part bigint, start_in_part bigint, shard_tokens bigint, doc_ids array<bigint>, "
    "doc_tokens array<bigint>, "
    + ", ".join(f"`{name}` binary" for name in Grammar._fields)
)
# Shard rows are large, so row groups must be flushed after a few rows rather than the default 100.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> None:
    """Tokenize each full text, append `end_id` and write the tokens in ascending `doc_id` order.

    `path` must not already contain a store. Null or empty text is stored as just `end_id`, and a
    very long text produces a larger shard. Rows with a null id are dropped. Rows with duplicate ids
    are all stored, ordered by text. Empty input produces an empty store, and other columns
    are ignored.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        part, start = None, 0
        for shard in slice_text_batches(batches, shard_text_bytes):
            ids, offsets = encoder().encode_documents(shard["text"], end_id)
            part = shard["doc_id"][0].as_py() if part is None else part
            row = {"part": part, "start_in_part": start, "shard_tokens": len(ids)}
            row |= {
                "doc_ids": shard["doc_id"].to_numpy(),
                "doc_tokens": np.diff(offsets),
            }
            row |= {
                name: pack_bits(array)
                for name, array in compress(ids)._asdict().items()
            }
            yield pa.RecordBatch.from_pylist([row])
            start += len(ids)

    partitioned = (
        select_id_and_text(docs)
        .filter("doc_id IS NOT NULL")
        .repartitionByRange("doc_id")
    )
    shards = partitioned.sortWithinPartitions("doc_id", "text").mapInArrow(
        compress_partition, _SHARD_SCHEMA
    )
    shards.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(f"{path}/shards")

    # The unpartitioned window has only one row per write task. Writing `parts` completes the store.
    part_sizes = _read_shards(docs.sparkSession, path).groupBy("part")
    part_sizes = part_sizes.agg(F.sum("shard_tokens").alias("tokens"))
    part_start = F.sum("tokens").over(Window.orderBy("part")) - col("tokens")
    part_sizes.select("part", part_start.alias("part_start")).write.parquet(
        f"{path}/parts"
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Return each stored document's `doc_id`, `start` offset in the corpus, `n_tokens` and `ids`.

    The ids are packed as little-endian unsigned 32-bit integers.
    """

    def decompress_shards(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard, grammar in _iter_shard_grammars(batches):
            offsets = lengths_to_offsets(shard["doc_tokens"])
            ids = to_binary_array(
                grammar.expand(grammar.sequence).astype(ID_TYPE), offsets
            )
            columns = [
                shard["doc_ids"],
                shard["shard_start"] + offsets[:-1],
                np.diff(offsets),
                ids,
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return _read_shards_with_offsets(spark, path).mapInArrow(decompress_shards, schema)


def read_spans(spans: DataFrame, path: str) -> DataFrame:
    """Return the packed `ids` for each distinct span of `length` tokens at offset `start`.

    Only symbols that overlap a span are expanded. Spans may cross document and shard boundaries and
    are clipped to the corpus. Spans that end up empty or have a null start or length are dropped.
    """
    shards = _read_shards_with_offsets(spans.sparkSession, path).drop(
        "doc_ids", "doc_tokens"
    )
    total_tokens = shards.agg(F.sum("shard_tokens")).first()[0] or 0

    def explode_blocks(start_col: str, length_col: str) -> str:
        first = f"greatest({start_col}, 0)"
        last = f"least({start_col} + {length_col}, {total_tokens}) - 1"
        block_size = POSITIONS_PER_BLOCK
        return f"explode(sequence({first} DIV {block_size}, ({last}) DIV {block_size})) AS block"

    def extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, grammar in _iter_shard_grammars(batches):
            shard_start = shard["shard_start"]
            block_start = shard["block"] * POSITIONS_PER_BLOCK
            low = max(shard_start, block_start)
            high = min(
                shard_start + shard["shard_tokens"], block_start + POSITIONS_PER_BLOCK
            )
            starts, lengths = np.array(shard["spans"]).T
            begins = np.maximum(starts, low)
            ends = np.minimum(starts + lengths, high)
            overlaps = begins < ends
            slices = grammar.slices(
                list(zip(begins[overlaps] - shard_start, ends[overlaps] - shard_start))
            )
            ids = pa.array(
                [tokens.astype(ID_TYPE).tobytes() for tokens in slices], pa.binary()
            )
            columns = [starts[overlaps], lengths[overlaps], begins[overlaps], ids]
            yield pa.record_batch(columns, ["start", "length", "begin", "ids"])

    requests = spans.selectExpr(
        "bigint(start) AS start", "bigint(length) AS length"
    ).distinct()
    requests = requests.dropna().filter(
        f"greatest(start, 0) < least(start + length, {total_tokens})"
    )
    requests = requests.selectExpr(
        "array(start, length) AS span", explode_blocks("start", "length")
    )
    # Group spans into bounded batches per block to avoid copying a shard for every span.
    batch_counts = requests.groupBy("block").agg(
        ceil(count("*") / SPANS_PER_READ).alias("lots")
    )
    reads = requests.join(batch_counts, "block").groupBy(
        "block", pmod(xxhash64("span"), "lots")
    )
    reads = reads.agg(collect_list("span").alias("spans")).select("block", "spans")
    shard_reads = shards.selectExpr(
        "*", explode_blocks("shard_start", "shard_tokens")
    ).join(reads, "block")
    fragments = shard_reads.mapInArrow(
        extract_spans, "start bigint, length bigint, begin bigint, ids binary"
    )
    ordered_ids = sort_array(collect_list(struct("begin", "ids")))["ids"]
    concatenated_ids = aggregate(
        ordered_ids, lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return fragments.groupBy("start", "length").agg(concatenated_ids.alias("ids"))


def pack_bits(values: np.ndarray) -> bytes:
    """Bit-pack uint32 values as a four-byte count followed by each bit plane in use."""
    width = int(values.max(initial=0)).bit_length()
    planes = (np.packbits(values & (1 << bit) != 0).tobytes() for bit in range(width))
    return len(values).to_bytes(4, "little") + b"".join(planes)


def unpack_bits(packed: bytes) -> np.ndarray:
    """Decode the output of `pack_bits` into a uint32 array."""
    values = np.zeros(int.from_bytes(packed[:4], "little"), np.uint32)
    planes = np.frombuffer(packed, np.uint8)[4:].reshape(
        -1, max(1, -(-len(values) // 8))
    )
    for plane in planes[::-1]:
        values <<= 1
        values |= np.unpackbits(plane, count=len(values))
    return values


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")


def _read_shards_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    parts = spark.read.schema("part bigint, part_start bigint").parquet(f"{path}/parts")
    shards = _read_shards(spark, path).join(parts, "part")
    return shards.withColumn("shard_start", col("part_start") + col("start_in_part"))


def _iter_shard_grammars(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Grammar]]:
    for batch in batches:
        for index in range(len(batch)):
            (shard,) = batch.slice(index, 1).to_pylist()
            yield shard, Grammar(
                *(unpack_bits(shard[name]) for name in Grammar._fields)
            )
