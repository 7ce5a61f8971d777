"""Weighted PageRank on an undirected graph, with a guaranteed error bound."""

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, monotonically_increasing_id

from newsdesk.scratch import discard, materialize

EDGES_PER_SLICE = 50_000
ITERATIONS_PER_CHECK = 6


def weighted_pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.001,
    arcs_per_slice: int = EDGES_PER_SLICE,
) -> DataFrame:
    """Return each `node` with its degree (`neighbours`), weighted degree (`strength`) and `score`.

    `edges` lists each pair of distinct nodes once, as `a`, `b` and a positive weight `n`.
    Scores average 1, and each is within the relative `tolerance` of the exact solution.
    Iterations between convergence checks reuse one shuffle of the arcs (directed edges) and
    otherwise shuffle only scores and their sums.
    """
    if not 0 <= damping < 1 or tolerance < 1e-9:
        raise ValueError(
            "damping must lie in [0, 1) and tolerance must be at least 1e-9"
        )
    edges = materialize(edges)
    directed_edges = edges.selectExpr(
        "n",
        "inline(array(struct(a AS node, b AS other), struct(b AS node, a AS other)))",
    )
    nodes = _index_nodes(directed_edges, arcs_per_slice)
    arcs = materialize(_partition_edges(directed_edges, nodes))
    mean_strength, has_hubs = nodes.selectExpr(
        "avg(strength)", "max(slices) > 1"
    ).first()
    # Without hub nodes, each iteration's output is already partitioned by the next join key.
    join_keys = ["id", "slice"] if has_hubs else ["id"]

    initial_score = col("strength") / mean_strength * damping + (1 - damping)
    scores = nodes.select(
        "id",
        "slices",
        "strength",
        initial_score.alias("guess"),
        initial_score.alias("earlier"),
    )
    acceleration_factors = _chebyshev_weights(damping)
    previous_scores = []
    while True:
        for acceleration in islice(acceleration_factors, ITERATIONS_PER_CHECK):
            scores = _run_iteration(arcs, scores, join_keys, damping, acceleration)
        scores = materialize(scores)
        discard(*previous_scores)
        previous_scores = [scores]
        if _has_converged(scores, damping, tolerance):
            discard(edges, arcs)
            return nodes.join(scores.select("id", "score"), "id").drop("id", "slices")


def _index_nodes(directed_edges: DataFrame, arcs_per_slice: int) -> DataFrame:
    """Compute node degrees and assign numeric IDs, materializing the result to keep IDs stable."""
    degrees = directed_edges.groupBy("node").agg(
        count("*").alias("neighbours"), F.sum("n").alias("strength")
    )
    num_slices = ceil(col("neighbours") / arcs_per_slice).alias("slices")
    return materialize(
        degrees.select("*", monotonically_increasing_id().alias("id"), num_slices)
    )


def _partition_edges(directed_edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Map endpoints to node IDs and salt each hub's arcs into slices to spread them across tasks.

    Each node also gets a zero-weight self-loop that carries its state into the next iteration.
    """
    targets = nodes.selectExpr("node AS other", "id AS target")
    arcs = directed_edges.join(nodes, "node").join(targets, "other")
    arcs = arcs.selectExpr(
        "id", "pmod(xxhash64(target), slices) AS slice", "target", "n"
    )
    self_loops = nodes.selectExpr("id", "0L AS slice", "id AS target", "0L AS n")
    return arcs.union(self_loops)


def _run_iteration(
    arcs: DataFrame,
    scores: DataFrame,
    join_keys: list[str],
    damping: float,
    acceleration: float,
) -> DataFrame:
    """Apply the PageRank update to `guess` to compute `score`, then extrapolate the next guess."""
    replicated_scores = scores.selectExpr(
        "*", "explode(sequence(0L, slices - 1)) AS slice"
    )
    node_state = [
        expr(f"max(if(id = target, {column}, NULL)) AS {column}")
        for column in ("slices", "strength", "guess", "earlier")
    ]
    score = expr(f"{1 - damping}D + {damping}D * sum(guess * n / strength) AS score")
    return (
        arcs.join(replicated_scores.hint("merge"), join_keys)
        .groupBy("target")
        .agg(score, *node_state)
        .selectExpr(
            "target AS id",
            "slices",
            "strength",
            "score",
            f"earlier + {acceleration}D * (score - earlier) AS guess",
            "guess AS earlier",
        )
    )


def _chebyshev_weights(damping: float) -> Iterator[float]:
    """Yield Chebyshev semi-iteration weights, which cut the worst-case iteration count to a third.

    The method applies because an undirected graph has real eigenvalues, here in [-damping, damping].
    """
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - damping**2 * weight / 4)
        yield weight


def _has_converged(scores: DataFrame, damping: float, tolerance: float) -> bool:
    """Check convergence by bounding each node's error using the last iteration's residuals.

    If no residual exceeds e * (1 - damping) * (1 + c * strength), no error exceeds
    e * (solution + c * strength). With c the minimum ratio of score to strength, the relative error
    is at most about 2e, and hubs need not converge to the same absolute precision as leaves.
    """
    min_ratio = scores.selectExpr("min(earlier / strength)").scalar()
    max_residual = (min_ratio * col("strength") + 1) * (
        (1 - damping) * tolerance / (2 + tolerance)
    )
    return scores.filter(expr("abs(score - earlier)") > max_residual).isEmpty()
