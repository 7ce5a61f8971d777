"""Compare pair counts, components, PageRank and similarity with brute-force results."""

from collections import Counter
from itertools import combinations, combinations_with_replacement, pairwise
from random import Random

import numpy as np
import pytest

from newsdesk.operators.components import connected_components
from newsdesk.operators.pagerank import weighted_pagerank
from newsdesk.operators.pairs import cooccurrence_counts
from newsdesk.operators.similarity import cosine_similarities
from newsdesk.plans.networks.queries import keyword_centrality
from tests.support import make_df, collect_sorted_rows, run_sql


def solve_pagerank(weights: dict) -> dict:
    """Return the degree, strength (weighted degree) and exact PageRank score of each node."""
    nodes = sorted({node for pair in weights for node in pair})
    index = {node: position for position, node in enumerate(nodes)}
    adjacency = np.zeros((len(nodes), len(nodes)))
    for (a, b), weight in weights.items():
        adjacency[index[a], index[b]] = adjacency[index[b], index[a]] = weight
    strength = adjacency.sum(axis=0)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * adjacency / strength, np.full(len(nodes), 0.15)
    )
    return dict(zip(nodes, zip((adjacency > 0).sum(axis=0), strength, scores)))


def assert_ranks_match(actual: dict, expected: dict) -> None:
    assert actual.keys() == expected.keys()
    for node, (degree, strength, score) in expected.items():
        assert actual[node] == (degree, strength, pytest.approx(score, rel=0.001))


@pytest.mark.parametrize("block_size", [1, 3, 64])
def test_cooccurrence_counts_match_brute_force_for_any_block_size(spark, block_size):
    rng = Random(1)
    item_lists = [rng.sample(range(12), rng.randrange(11)) for _ in range(30)] * 2
    expected = Counter(
        pair
        for items in item_lists
        for pair in combinations_with_replacement(sorted(items), 2)
    )
    df = make_df(spark, [(items,) for items in [*item_lists, None]], "items array<int>")
    counts = cooccurrence_counts(df, "items", block_size)
    assert {(a, b): n for a, b, n in collect_sorted_rows(counts)} == expected


@pytest.mark.parametrize("links_per_chunk", [1, 10_000])
def test_connected_components_of_chains_stars_and_cycles(spark, links_per_chunk):
    nodes = Random(2).sample(
        [f"{prefix}{n}" for prefix in "aＡ\U0001f4f0" for n in range(60)], 150
    )
    chain = nodes[:100]
    star = sorted(nodes[100:140])
    cycle = nodes[140:148]
    pair = nodes[148:]
    edges = [
        *pairwise(chain),
        *((star[-1], node) for node in star),
        *pairwise([*cycle, cycle[0]]),
    ]
    edges += [tuple(pair), tuple(reversed(pair)), ("alone", "alone")]

    # With one edge per Arrow batch and chunk, tasks cannot compress paths locally.
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", links_per_chunk)
    components = connected_components(
        make_df(session, edges, "a string, b string"), links_per_chunk
    )
    assert collect_sorted_rows(components) == sorted(
        (node, min(component), len(component))
        for component in (chain, star, cycle, pair)
        for node in component
    )


def test_pagerank_on_slowly_converging_graphs_with_sliced_hub(spark):
    weights = {(0, leaf): 1 for leaf in range(1, 300)}
    weights |= {pair: 1 + pair[0] % 7 for pair in pairwise(range(299, 340))}
    weights |= {(400, 401): 10**9, (401, 402): 1}
    edges = make_df(
        spark, [(*pair, n) for pair, n in weights.items()], "a int, b int, n bigint"
    )
    ranks = collect_sorted_rows(weighted_pagerank(edges, arcs_per_slice=16))
    assert_ranks_match({row[0]: row[1:] for row in ranks}, solve_pagerank(weights))


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_keyword_centrality_matches_exact_pagerank(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    weights = Counter()
    for keywords in run_sql("SELECT keywords_raw FROM articles", data_dir)[
        0
    ].to_pylist():
        tags = {(tag["name"], tag["value"]) for tag in keywords or [] if tag}
        weights.update(combinations(sorted(filter(all, tags)), 2))
    ranks = collect_sorted_rows(keyword_centrality(spark, data_dir))
    assert_ranks_match({row[:2]: row[2:] for row in ranks}, solve_pagerank(weights))


@pytest.mark.parametrize(
    ("vectors_per_block", "features_per_shard"), [(3, 4), (256, 4096)]
)
def test_cosine_similarities_match_brute_force_for_any_block_and_shard_size(
    spark, vectors_per_block, features_per_shard
):
    rng = Random(3)
    vectors = {
        name: {f"w{word}": rng.randrange(1, 9) for word in rng.sample(range(15), 4)}
        for name in ["", "Ａ", "\U0001f4f0", *"abcdefg"]
    }
    vectors["apart"] = {"unique": 2}
    expected = []
    for a, b in combinations(sorted(vectors), 2):
        shared_words = vectors[a].keys() & vectors[b].keys()
        norm_product = np.prod(
            [np.linalg.norm(list(vectors[name].values())) for name in (a, b)]
        )
        cosine = (
            sum(vectors[a][word] * vectors[b][word] for word in shared_words)
            / norm_product
        )
        expected.append((a, b, len(shared_words), pytest.approx(cosine)))

    entries = [
        (name, *entry) for name, vector in vectors.items() for entry in vector.items()
    ]
    df = make_df(spark, entries, "desk string, word string, n bigint")
    assert (
        collect_sorted_rows(
            cosine_similarities(df, vectors_per_block, features_per_shard)
        )
        == expected
    )
