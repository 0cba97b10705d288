"""Graph algorithms implemented as iterative joins. Each runs to convergence regardless of graph size.

Neighbours are only aggregated or joined, never collected into a list, so high-degree nodes are safe.
Each iteration replaces the previous checkpoint in shared storage, which truncates the query plan and
tolerates executor loss.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement, pairwise
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from mergemart.operators.joins import lookup_join
from mergemart.session import IterationCheckpointer, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the smallest node in that component.

    ``edges`` has one row per undirected edge, with ``high > low``, and is read several times. The
    large-star and small-star steps of Kiveris et al. (2014) turn each component into a star around
    its smallest node. The number of iterations is polylogarithmic, even for long chains.
    """
    checkpointer = IterationCheckpointer()
    while True:
        edges = checkpointer.write(_small_star(_large_star(edges)))
        if edges.filter("moved").isEmpty():
            members = edges.select(
                col("high").alias("node"), col("low").alias("component")
            )
            return members.union(edges.select("low", "low").distinct())


def find_roots(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add the node's ``root`` and ``depth`` to each ``(*group_cols, node, parent)`` edge of a forest.

    Uses pointer jumping: each iteration replaces a node's known ancestor with that ancestor's own,
    doubling the distance covered, so a chain of length n takes about log2(n) iterations.
    """
    initial_state = {"root": col("parent"), "depth": lit(1), "settled": lit(False)}
    checkpointer = IterationCheckpointer()
    paths = checkpointer.write(edges.withColumns(initial_state))
    while not paths.filter(~col("settled")).isEmpty():
        ancestors = paths.select(
            *group_cols,
            col("node").alias("root"),
            struct(*initial_state).alias("onward"),
        )
        next_state = {
            "root": coalesce("onward.root", "root"),
            "depth": col("depth") + coalesce("onward.depth", lit(0)),
            "settled": coalesce("onward.settled", lit(True)),
        }
        paths = checkpointer.write(
            lookup_join(paths, ancestors, [*group_cols, "root"])
            .withColumns(next_state)
            .drop("onward")
        )
    return paths.drop("settled")


def find_reachable_nodes(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the ``(*group_cols, node)`` rows that are reachable from a null parent.

    ``edges`` holds directed ``(*group_cols, node, parent)`` edges. A node may have several parents, and
    cycles are allowed. Each iteration compresses paths through parents that are already reached or have a
    single parent themselves, so a chain of length n takes about log2(n) iterations.
    """
    checkpointer = IterationCheckpointer()
    reached_count = -1
    while True:
        edges = checkpointer.write(edges.distinct())
        reached = edges.filter(isnull("parent")).select(*group_cols, "node")
        previous_count = reached_count
        reached_count = reached.count()
        if reached_count == previous_count:
            return reached
        parent_stats = edges.groupBy(*group_cols, "node").agg(
            bool_or(isnull("parent")).alias("reached"),
            F.min("parent").alias("least"),
            F.max("parent").alias("most"),
        )
        next_parent = (
            when(col("reached"), None)
            .when(expr("least = most"), col("least"))
            .otherwise(col("parent"))
        )
        joined = lookup_join(
            edges,
            parent_stats.withColumnRenamed("node", "parent"),
            [*group_cols, "parent"],
        )
        edges = joined.select(*group_cols, "node", next_parent.alias("parent"))


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.009,
    checkpoint_interval: int = 8,
) -> DataFrame:
    """Compute weighted PageRank over ``(source, target, weight)`` edges, which are read several times.

    Returns ``(node, score)``. Scores sum to 1 and each has a relative error of at most ``tolerance``.
    Dangling nodes (those without outgoing edges) distribute their score uniformly. As that only scales
    the solution, it is enough to solve ``y = 1 + damping * incoming(y)`` and normalise at the end.

    If no node's residual exceeds ``e``, the relative error of every ``y`` is at most ``e``, which makes
    the stopping criterion exact. Reduced-rank extrapolation after every ``checkpoint_interval`` steps
    converges in far fewer steps than plain iteration.
    """
    transitions = materialize(_normalize_edge_weights(edges))
    checkpointer = IterationCheckpointer()
    scores = transitions.filter("is_own").select(
        col("source").alias("node"), lit(1.0).alias("y0")
    )
    while True:
        for step in range(checkpoint_interval):
            scores = _propagate_scores(transitions, scores, step, damping)
        history = checkpointer.write(scores)
        estimate, max_residual = _extrapolate(
            history, [col(f"y{step}") for step in range(checkpoint_interval + 1)]
        )
        scores = history.select("node", estimate.alias("y0"))
        if max_residual <= tolerance / (2 + tolerance):
            total = scores.agg(F.sum("y0")).scalar()
            return scores.select("node", (col("y0") / total).alias("score"))


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return (
        edges.groupBy("high")
        .agg(F.min("low").alias("lowest"))
        .withColumnRenamed("high", node_col)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    return lookup_join(edges, _min_neighbours(edges, "low"), ["low"]).select(
        "high",
        coalesce("lowest", "low").alias("low"),
        isnotnull("lowest").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    is_rewired = col("low") != col("lowest")
    new_edges = lookup_join(edges, _min_neighbours(edges, "high"), ["high"]).select(
        when(is_rewired, col("low")).otherwise(col("high")).alias("high"),
        col("lowest").alias("low"),
        (col("moved") | is_rewired).alias("moved"),
    )
    return new_edges.groupBy("high", "low").agg(bool_or("moved").alias("moved"))


def _normalize_edge_weights(edges: DataFrame) -> DataFrame:
    """Normalise edge weights per source, and add an ``is_own`` self-loop that preserves each node's row."""
    totals = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    normalized = lookup_join(edges, totals, ["source"]).select(
        "source",
        "target",
        (col("weight") / col("total")).alias("share"),
        lit(False).alias("is_own"),
    )
    nodes = edges.select(explode(array("source", "target")).alias("node")).distinct()
    return normalized.union(nodes.select("node", "node", lit(0.0), lit(True)))


def _propagate_scores(
    transitions: DataFrame, scores: DataFrame, step: int, damping: float
) -> DataFrame:
    """Run one PageRank step, adding the column ``y<step + 1>`` to each node's previous scores."""
    previous_scores = [
        expr(f"max(y{index}) FILTER (WHERE is_own) AS y{index}")
        for index in range(step + 1)
    ]
    next_score = 1 + damping * F.sum(col("share") * col(f"y{step}"))
    contributions = lookup_join(
        transitions, scores.withColumnRenamed("node", "source"), ["source"], "inner"
    )
    return contributions.groupBy(col("target").alias("node")).agg(
        *previous_scores, next_score.alias(f"y{step + 1}")
    )


def _extrapolate(
    history: DataFrame, iterates: Sequence[Column]
) -> tuple[Column, float]:
    """Return the minimum-residual combination of consecutive ``iterates`` and its maximum per-node residual.

    Falls back to the last iterate if the combination is no better, which guarantees progress.
    """
    residuals = [current - previous for previous, current in pairwise(iterates)]
    step_count = len(residuals)
    index_pairs = list(combinations_with_replacement(range(step_count), 2))
    products = history.agg(
        *[F.sum(residuals[row] * residuals[column]) for row, column in index_pairs]
    ).first()
    gram = np.zeros((step_count, step_count))
    for (row, column), product in zip(index_pairs, products, strict=True):
        gram[row, column] = gram[column, row] = product or 0.0
    if not gram[-1, -1]:
        return iterates[-1], 0.0

    # The residuals are nearly linearly dependent; a small ridge term keeps the system solvable.
    weights = np.linalg.solve(
        gram + 1e-13 * np.diag(gram.diagonal()), np.ones(step_count)
    )
    weights = (weights / weights.sum()).tolist()

    def weighted_sum(columns: Sequence[Column]) -> Column:
        return reduce(
            add,
            [column * weight for column, weight in zip(columns, weights, strict=True)],
        )

    errors = [F.abs(weighted_sum(residuals)), F.abs(residuals[-1])]
    combined_sum, last_sum, combined_max, last_max = history.agg(
        *map(F.sum, errors), *map(F.max, errors)
    ).first()
    return (
        (weighted_sum(iterates[1:]), combined_max)
        if combined_sum < last_sum
        else (iterates[-1], last_max)
    )
