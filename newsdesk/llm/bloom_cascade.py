"""Exact set membership as a column expression: a Bloom filter cascade (Larisch et al., 2017).

The first filter holds the member keys. The second holds the first filter's false positives within
the universe, the third holds the members that pass the second, and so on until no false positives
remain. For any key in the universe, the first filter to reject it determines its membership.
Construction and lookup use only Spark SQL functions and require no joins.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_or,
    col,
    collect_list,
    explode,
    forall,
    get,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
    xxhash64,
)

from newsdesk.scratch import materialize

# Each hash function halves the false positive rate at a cost of 1.44 extra bits per key.
HASHES_PER_LEVEL = 6


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter's bit array, as comma-separated 64-bit `words`, and its hash parameters."""

    words: str
    bits: int
    hashes: int
    seed: int

    @classmethod
    def of(
        cls, keys: DataFrame, num_keys: int, num_hashes: int, seed: int
    ) -> "BloomFilter":
        """Build a filter from the `key` column, sized for `num_keys` values."""
        num_words = math.ceil(num_keys * num_hashes / math.log(2) / 64)
        bit_indices = [
            _bit_index(col("key"), lit(n), seed, 64 * num_words)
            for n in range(num_hashes)
        ]
        masks = keys.select(explode(array(*bit_indices)).alias("place")).selectExpr(
            "place DIV 64 AS index", "shiftleft(1L, int(place % 64)) AS word"
        )
        zeros = keys.sparkSession.range(num_words).selectExpr("id", "0L")
        words = masks.union(zeros).groupBy("index").agg(bit_or("word").alias("word"))
        sorted_words = sort_array(collect_list(struct("index", "word")))["word"]
        (serialized,) = words.agg(
            array_join(sorted_words.cast("array<string>"), ",")
        ).first()
        return cls(serialized, 64 * num_words, num_hashes, seed)

    def might_contain(self, key: Column) -> Column:
        """Return whether all of the key's bits are set."""
        # Spark constant-folds this, which is much faster than passing in one literal per word.
        words = split(lit(self.words), ",").cast("array<bigint>")

        def is_bit_set(hash_index: Column) -> Column:
            bit_index = _bit_index(key, hash_index, self.seed, self.bits)
            word = get(words, shiftright(bit_index, 6).cast("int"))
            return getbit(word, (bit_index % 64).cast("int")) == 1

        return forall(sequence(lit(0), lit(self.hashes - 1)), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    """A filter of the member keys, followed by filters of each previous level's false positives."""

    levels: tuple[BloomFilter, ...]

    def contains(self, key: Column) -> Column:
        """Return whether `key` is a member. Exact for keys in the universe; false for null."""
        is_member = lit(False)
        for level in reversed(self.levels):
            is_member = level.might_contain(key) & ~is_member
        return key.isNotNull() & is_member


def build_cascade(
    members: DataFrame, universe: DataFrame, universe_size: int
) -> BloomCascade:
    """Encode which `key` values in `universe` are in `members`. Both may contain duplicates.

    `universe_size` is an upper bound on the number of distinct keys. The first level is sized to
    produce about as many false positives as there are members, so the whole cascade uses roughly
    `18 + 1.44 * log2(universe_size / n)` bits per member for `n` members.
    """
    members = members.select("key").dropna().distinct()
    num_keys = members.count()
    if not num_keys:
        return BloomCascade(())
    num_hashes = max(1, math.ceil(math.log2(max(universe_size, 1) / num_keys)))
    levels = [BloomFilter.of(members, num_keys, num_hashes, seed=0)]

    key = col("key")
    matches = universe.filter(key.isNotNull() & levels[0].might_contain(key))
    labeled = members.selectExpr("key", "true AS listed").union(
        matches.selectExpr("key", "false")
    )
    remaining = materialize(labeled.groupBy("key").agg(F.max("listed").alias("listed")))
    while num_keys := (
        level_keys := remaining.filter(f"listed = {len(levels) % 2 == 0}")
    ).count():
        levels.append(
            BloomFilter.of(level_keys, num_keys, HASHES_PER_LEVEL, seed=len(levels))
        )
        remaining = remaining.filter(levels[-1].might_contain(key))
    return BloomCascade(tuple(levels))


def _bit_index(key: Column, hash_index: Column, seed: int, num_bits: int) -> Column:
    return pmod(xxhash64(lit(seed), hash_index, key), num_bits)
