"""Find similar 64-bit fingerprints using the generalised pigeonhole principle (Qin et al., 2018).

Split the bits into m partitions and assign each a threshold of -1 or more, so that the thresholds
sum to `max_distance - m + 1`. Two fingerprints within `max_distance` are then within the threshold
on at least one partition. Thresholds are chosen per fingerprint to minimise the expected number of
candidates, which avoids hot buckets. Estimates affect only the cost, never the result.
"""

import math
from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, posexplode

BITS = 64
HISTOGRAM_BITS = 16
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 16
PROBES_PER_BATCH = 1 << 18


def find_hamming_neighbours(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Pair each distinct `fingerprint` with every smaller `neighbour` within `max_distance` bits.

    A pair may appear once per bit partition. Materialize the input first, as it is read repeatedly.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"the distance must be from 0 to {BITS - 1}")
    fingerprints = fingerprints.select("fingerprint")
    cooccurrence = _aggregate_counters(
        fingerprints, _bit_cooccurrence_counts, BITS * BITS
    ).reshape(BITS, BITS)
    total = fingerprints.count()
    partitions = group_correlated_bits(
        cooccurrence, total, partition_count(total, max_distance)
    )

    def compute_histograms(values: np.ndarray) -> np.ndarray:
        bins = (_histogram_bins(values, bits) for bits in partitions)
        return np.concatenate(
            [np.bincount(b, minlength=1 << HISTOGRAM_BITS) for b in bins]
        )

    counts = _aggregate_counters(
        fingerprints, compute_histograms, len(partitions) << HISTOGRAM_BITS
    )
    counts = counts.reshape(len(partitions), -1)
    cost_tables = [
        _build_cost_table(*pair, max_distance) for pair in zip(counts, partitions)
    ]
    # If all of a fingerprint's buckets are hot, fall back to looking up each possible neighbour.
    # This bounds the work per fingerprint, regardless of how many near-duplicates it has.
    indexed_partitions = [*partitions, list(range(BITS))]
    lookup_cost = PROBE_COST * _hamming_ball_size(BITS, max_distance)

    def emit_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            costs = [
                table[:, _histogram_bins(values, bits)]
                for table, bits in zip(cost_tables, partitions)
            ]
            thresholds, cost = allocate_thresholds(costs)
            use_lookup = cost > lookup_cost
            thresholds = [
                *np.where(use_lookup, -1, thresholds),
                np.where(use_lookup, max_distance, -1),
            ]
            for part, (bits, part_thresholds) in enumerate(
                zip(indexed_partitions, thresholds)
            ):
                for threshold in np.unique(part_thresholds[part_thresholds >= 0]):
                    yield from _generate_probes(
                        values[part_thresholds == threshold], part, bits, threshold
                    )

    probes = fingerprints.mapInArrow(
        emit_probes, "fingerprint bigint, part int, key bigint"
    )
    keys = [
        col("fingerprint").bitwiseAND(_bitmask(bits)) for bits in indexed_partitions
    ]
    index = fingerprints.select(
        col("fingerprint").alias("neighbour"),
        posexplode(array(*keys)).alias("part", "key"),
    )
    match_condition = f"neighbour < fingerprint AND bit_count(fingerprint ^ neighbour) <= {max_distance}"
    # A sort-merge join can spill to disk, and AQE splits partitions skewed by a large bucket.
    candidates = probes.join(index.hint("merge"), ["part", "key"])
    return candidates.filter(match_condition).select("fingerprint", "neighbour")


def partition_count(num_fingerprints: int, max_distance: int) -> int:
    """Return the lowest-cost number of bit partitions; larger corpora need fewer, wider ones."""

    def estimate_cost(count: int) -> float:
        width = BITS // count
        threshold_sum = max_distance - count + 1
        num_probes = sum(
            _hamming_ball_size(width, (threshold_sum + part) // count)
            for part in range(count)
        )
        return (
            num_probes * (PROBE_COST + num_fingerprints / 2**width) + count * PROBE_COST
        )

    return min(range(1, max_distance + 2), key=estimate_cost)


def group_correlated_bits(
    cooccurrence: np.ndarray, total: int, count: int
) -> list[list[int]]:
    """Partition the bits evenly, greedily adding the bit most correlated with each partition.

    `cooccurrence[i, j]` counts the fingerprints with both bits i and j set. Grouping correlated
    bits confines skew to a few partitions that probes can avoid, rather than spreading it to all.
    """
    frequencies = cooccurrence / max(total, 1)
    covariance = np.abs(
        frequencies - np.outer(frequencies.diagonal(), frequencies.diagonal())
    )
    np.fill_diagonal(covariance, 0)
    unassigned, partitions = list(range(BITS)), []
    for remaining in range(count, 0, -1):
        bits = []
        for _ in range(len(unassigned) // remaining):
            bits.append(
                unassigned.pop(
                    int(
                        covariance[np.ix_(unassigned, bits or unassigned)]
                        .sum(1)
                        .argmax()
                    )
                )
            )
        partitions.append(sorted(bits))
    return partitions


def allocate_thresholds(costs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Find each fingerprint's optimal thresholds, and their cost, by dynamic programming.

    `costs[partition][threshold + 1, fingerprint]` covers thresholds from -1 to the distance. Each
    partition is allocated `threshold + 1` units, which must sum to exactly `distance + 1`.
    """
    budget = len(costs[0]) - 1
    columns = np.arange(costs[0].shape[1])
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[: units + 1] + min_costs[units::-1] for units in range(budget + 1)
        ]
        choices.append(np.stack([option.argmin(0) for option in options]))
        min_costs = np.stack([option.min(0) for option in options])
    remaining = np.full(len(columns), budget)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[remaining, columns])
        remaining = remaining - allocations[-1]
    return np.stack([remaining, *reversed(allocations)]) - 1, min_costs[budget]


def _build_cost_table(
    counts: np.ndarray, bits: list[int], max_distance: int
) -> np.ndarray:
    """Estimate the probe and candidate cost for each threshold and histogram bin."""
    bins = np.arange(1 << min(len(bits), HISTOGRAM_BITS))
    mean_count = counts.sum() / len(bins)
    # Many buckets share a bin. Attribute any count beyond random variation to the probed bucket.
    excess = np.maximum(counts[bins] - mean_count - 4 * math.sqrt(mean_count), 0)
    cost_by_distance = np.zeros((max_distance + 1, len(bins)))
    cost_by_distance[0] = PROBE_COST + excess + counts.sum() / 2.0 ** len(bits)
    for pos in range(len(bits)):
        cost_by_distance[1:] += cost_by_distance[
            :-1, bins ^ (1 << pos % HISTOGRAM_BITS)
        ]
    return np.vstack([np.zeros(len(bins)), cost_by_distance.cumsum(0)]).astype(
        np.float32
    )


def _histogram_bins(values: np.ndarray, bits: list[int]) -> np.ndarray:
    """XOR-fold a partition's bits into a bin index; flipping an input bit flips one index bit."""
    bins = np.zeros(len(values), np.int64)
    for pos, bit in enumerate(bits):
        bins ^= (values >> bit & 1) << pos % HISTOGRAM_BITS
    return bins


def _generate_probes(
    values: np.ndarray, part: int, bits: list[int], threshold: int
) -> Iterator[pa.RecordBatch]:
    flip_masks = np.array(
        [_bitmask(f) for n in range(threshold + 1) for f in combinations(bits, n)]
    )
    for chunk in np.array_split(
        values, math.ceil(len(values) * len(flip_masks) / PROBES_PER_BATCH)
    ):
        keys = ((chunk & _bitmask(bits))[:, None] ^ flip_masks).ravel()
        parts = np.full(len(keys), part, np.int32)
        yield pa.record_batch(
            {"fingerprint": chunk.repeat(len(flip_masks)), "part": parts, "key": keys}
        )


def _aggregate_counters(
    fingerprints: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Sum `size` counters over all fingerprints, pre-aggregating in each task before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            counts += count_fn(batch["fingerprint"].to_numpy())
        yield pa.record_batch(
            {"counter": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = fingerprints.mapInArrow(
        count_partition, "counter bigint, n bigint"
    )
    counters, sums = partial_counts.groupBy("counter").agg(F.sum("n")).toArrow()
    return np.bincount(counters.to_numpy(), sums.to_numpy(), size)


def _bit_cooccurrence_counts(values: np.ndarray) -> np.ndarray:
    bits = (values[:, None] >> np.arange(BITS) & 1).astype(np.float64)
    return (bits.T @ bits).astype(np.int64).ravel()


def _bitmask(bits: list[int] | tuple[int, ...]) -> int:
    """Return a signed 64-bit mask with the given bits set."""
    return sum(1 << bit if bit < BITS - 1 else -(1 << bit) for bit in bits)


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, distance) for distance in range(radius + 1))
