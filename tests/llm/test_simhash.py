import re
from itertools import combinations, product
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from newsdesk.llm import pigeonhole
from newsdesk.llm.simhash import drop_near_duplicates, find_near_duplicates, simhash
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, edge_case_rows, random_text
from tests.support import evaluate_column_function, make_df, collect_sorted_rows


def reference_simhash(text, width=3):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    starts = range(max(len(words) - width + 1, bool(words)))
    hashes = [
        xxh64_intdigest(" ".join(words[n : n + width]).encode(), 42) for n in starts
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def signed(value):
    return value - (value >> 63 << 64)


@pytest.mark.parametrize("width", [1, 3])
def test_fingerprints_match_reference_implementation(spark, width):
    texts = [*EDGE_CASE_TEXTS, "a b c d", "É é"]
    actual = evaluate_column_function(spark, lambda text: simhash(text, width), texts)
    assert actual == [signed(reference_simhash(text, width)) for text in texts]


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).exponential(size=(3, 5, 200)).cumsum(1) ** 3
    thresholds, min_costs = pigeonhole.allocate_thresholds(list(costs))
    assert (thresholds.sum(0) == 3 - 3 + 1).all() and thresholds.min() == -1
    for query in range(200):
        valid_allocations = [
            allocation
            for allocation in product(range(5), repeat=3)
            if sum(allocation) == 4
        ]
        optimal_cost = min(
            costs[range(3), allocation, query].sum() for allocation in valid_allocations
        )
        actual_cost = costs[range(3), thresholds[:, query] + 1, query].sum()
        assert actual_cost == pytest.approx(optimal_cost) == min_costs[query]


def test_correlated_bits_share_a_partition():
    bits = np.random.default_rng(1).integers(2, size=(2_000, 64))
    correlated_bits = list(range(1, 64, 4))
    bits[:, correlated_bits] = bits[:, [1]]
    partitions = pigeonhole.group_correlated_bits(bits.T @ bits, len(bits), 3)
    assert sorted(sum(partitions, [])) == list(range(64)) and set(
        correlated_bits
    ) <= set(partitions[0])
    assert [pigeonhole.partition_count(n, 2) for n in (10**5, 10**10)] == [3, 2]


@pytest.mark.parametrize(
    ("distance", "partitions", "probe_cost"),
    [(0, 1, 16), (2, 3, 16), (2, 3, 0.5), (2, 3, 0.001), (3, 2, 16)],
)
def test_finds_all_pairs_within_hamming_distance(
    spark, monkeypatch, distance, partitions, probe_cost
):
    monkeypatch.setattr(pigeonhole, "PROBE_COST", probe_cost)
    monkeypatch.setattr(pigeonhole, "partition_count", lambda *_: partitions)
    random = Random(distance)
    centres = [0, 2**64 - 1] * 150 + [random.getrandbits(64) for _ in range(40)] * 5
    flips = (random.sample(range(64), random.randrange(4)) for _ in centres)
    fingerprints = {
        centre ^ sum(1 << bit for bit in bits) for centre, bits in zip(centres, flips)
    }
    fingerprints |= {random.getrandbits(12) << 52 for _ in range(300)}
    df = make_df(
        spark, [(signed(value),) for value in fingerprints], "fingerprint bigint"
    )
    neighbour_pairs = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= distance
    )
    expected = {
        tuple(sorted(map(signed, pair), reverse=True)) for pair in neighbour_pairs
    }
    assert (
        set(
            collect_sorted_rows(
                pigeonhole.find_hamming_neighbours(df.coalesce(2), distance)
            )
        )
        == expected
    )


@pytest.fixture(scope="module")
def corpus():
    """Return rows and expected components: edge cases, many duplicates and a near-duplicate chain."""
    random = Random(3)
    rows = [*edge_case_rows(), *((n, "Same Text") for n in range(500, 560))]
    words = random_text(random, 900).split()
    for doc_id in random.sample(range(100, 200), 60):
        words[random.randrange(900)] = "changed"
        rows.append((doc_id, " ".join(words)))
    fingerprints = [
        (doc_id, reference_simhash(text)) for doc_id, text in rows if doc_id is not None
    ]
    component_ids = [doc_id for doc_id, _ in fingerprints]
    adjacency = [
        [n for n, (_, b) in enumerate(fingerprints) if (a ^ b).bit_count() <= 2]
        for _, a in fingerprints
    ]
    for _ in fingerprints:
        component_ids = [
            min(component_ids[n] for n in neighbours) for neighbours in adjacency
        ]
    return rows, sorted(
        (doc_id, signed(value), component_id)
        for (doc_id, value), component_id in zip(fingerprints, component_ids)
    )


def test_components_match_all_pairs_comparison(spark, corpus):
    rows, expected = corpus
    actual = find_near_duplicates(documents(spark, rows))
    assert (
        collect_sorted_rows(actual, "doc_id", "fingerprint", "component_id") == expected
    )
    fingerprints = {doc_id: value % 2**64 for doc_id, value, _ in expected}
    assert any(
        (fingerprints[doc_id] ^ fingerprints[component_id]).bit_count() > 2
        for doc_id, _, component_id in expected
    )


def test_dedup_keeps_one_complete_row_per_component(spark, corpus):
    docs = documents(spark, corpus[0])
    deduped_rows = collect_sorted_rows(drop_near_duplicates(docs))
    input_rows = collect_sorted_rows(docs)
    assert [row[0] for row in deduped_rows] == sorted(
        doc_id for doc_id, _, component_id in set(corpus[1]) if doc_id == component_id
    )
    assert all(row in input_rows for row in deduped_rows)
