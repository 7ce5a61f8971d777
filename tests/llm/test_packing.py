from collections import defaultdict
from itertools import accumulate, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from newsdesk.llm import packing
from newsdesk.llm.grouping_search import BinPacking
from newsdesk.llm.queries import WORD_TOKENIZER
from newsdesk.llm.tokens import tokenizer_file
from tests.llm.corpus import (
    documents,
    reference_token_ids,
    edge_case_rows,
    random_text,
    unpack_ids,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def make_triplet_sizes(num_bins):
    """Return sizes that exactly fill `num_bins` bins of 100 in triplets, a hard case for best-fit."""
    random = Random(num_bins)
    pairs = [(random.randint(36, 48), random.randint(25, 27)) for _ in range(num_bins)]
    return sorted(
        (size for a, b in pairs for size in (a, b, 100 - a - b)), reverse=True
    )


def test_lower_bound_never_exceeds_optimum():
    random = Random(1)
    assignments = np.array(list(product(range(5), repeat=5)))
    for _ in range(60):
        sizes = sorted(random.choices(range(1, 11), k=5), reverse=True)
        loads = (assignments[:, None] == np.arange(5)[:, None]) @ sizes
        optimum = (loads[loads.max(1) <= 10] > 0).sum(1).min()
        assert -(-sum(sizes) // 10) <= BinPacking(sizes, 10).fewest_possible <= optimum
    assert BinPacking([7, 7, 7, 4, 4], 10).fewest_possible == 4


def test_crossover_produces_valid_packing_with_full_donor_bin():
    problem = BinPacking([45] * 40 + [30] * 40 + [25] * 40, 100)
    random = Random(2)
    (recipient,), donor = problem.first_population(1, random), np.arange(120) % 40

    def get_bins(assignment):
        return {
            tuple(np.flatnonzero(assignment == bin_id)) for bin_id in set(assignment)
        }

    for _ in range(30):
        child = problem.crossover(recipient, donor, random)
        assert get_bins(child) & get_bins(donor) and get_bins(child) & get_bins(
            recipient
        )
        for assignment in child, problem.mutate(child, random):
            assert assignment.min() == 0 and set(problem.loads(assignment)) <= set(
                range(1, 101)
            )
    assert not get_bins(recipient) & get_bins(donor)


def test_elite_migrates_to_next_island():
    population = pa.Table.from_pylist(
        [{"shard": 0, "island": 2, "sizes": make_triplet_sizes(9), "bins": None}]
    )
    evolved = packing._make_epoch_function(0, 100, packing.SearchConfig())(
        population
    ).to_pylist()
    (migrant,) = (row for row in evolved if row["island"] == 0)
    assert migrant["cost"] == min(row["cost"] for row in evolved if row["island"] == 2)


def test_search_uses_fewer_sequences_than_best_fit(spark):
    sizes = make_triplet_sizes(40)
    pieces = make_df(
        spark, [(n, 0, size) for n, size in enumerate(sizes)], PIECES_SCHEMA
    )
    pieces = with_conflicting_columns(
        pieces, ["shard", "size", "row", "item", "bins", "offset", "sequence_id"]
    )
    packed, packed_multi_partition = (
        collect_sorted_rows(packing.pack_pieces(pieces.repartition(n), 100))
        for n in (1, 5)
    )
    (best_fit,) = BinPacking(sizes, 100).first_population(1, Random(0))
    assert (
        len({sequence_id for *_, sequence_id, _ in packed}) <= 42 < len(set(best_fit))
    )
    assert packed == packed_multi_partition


def test_underfilled_bins_are_repacked_across_shards(spark):
    pieces = make_df(spark, [(n, 0, 1) for n in range(60)], PIECES_SCHEMA)
    packed = packing.pack_pieces(
        pieces, 60, packing.SearchConfig(pieces_per_shard=5, epochs=1)
    )
    sequence_ids, offsets = zip(*collect_sorted_rows(packed, "sequence_id", "offset"))
    assert len(set(sequence_ids)) == 1 and offsets == tuple(range(60))


def test_packs_every_token_exactly_once_without_gaps(spark):
    random, capacity = Random(3), 128
    rows = edge_case_rows() + [
        (n, random_text(random, random.randrange(70))) for n in range(100, 250)
    ]
    rows += [(n, "a " * n) for n in (capacity * 3 - 1, capacity * 3)]
    tokenizer = tokenizer_file(WORD_TOKENIZER)
    pieces = packing.tokenize_into_pieces(
        documents(spark, rows), tokenizer, 1, capacity
    )
    packed = packing.pack_pieces(
        pieces, capacity, packing.SearchConfig(pieces_per_shard=200)
    ).cache()

    expected = []
    for (doc_id, _), ids in zip(
        rows, reference_token_ids(WORD_TOKENIZER, [text for _, text in rows])
    ):
        chunks = [
            (start, [*ids, 1][start : start + capacity])
            for start in range(0, len(ids) + 1, capacity)
        ]
        expected += [
            (doc_id, n, start, len(chunk), chunk)
            for n, (start, chunk) in enumerate(chunks)
        ]
    actual = [(*row[:4], unpack_ids(row[4])) for row in collect_sorted_rows(packed)]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)

    sequences = defaultdict(list)
    for sequence_id, *piece in collect_sorted_rows(
        packed, "sequence_id", "offset", "length", "ids"
    ):
        sequences[sequence_id].append(piece)
    assembled = dict(
        collect_sorted_rows(packing.assemble_sequences(packed), "sequence_id", "ids")
    )
    for sequence_id, sequence_pieces in sequences.items():
        offsets, lengths, ids = zip(*sequence_pieces)
        assert (
            offsets == tuple(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= capacity
        )
        assert assembled[sequence_id] == b"".join(ids)
    assert len(sequences) <= 1.02 * sum(row[3] for row in expected) / capacity
    packed.unpersist()


def test_handles_empty_input_and_rejects_oversized_piece(spark):
    assert packing.pack_pieces(make_df(spark, [], PIECES_SCHEMA), 10).isEmpty()
    with pytest.raises(PySparkException, match="from 1 to 10"):
        packing.pack_pieces(make_df(spark, [(1, 0, 11)], PIECES_SCHEMA), 10).collect()
