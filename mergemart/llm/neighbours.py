"""All-pairs cosine similarity search above a threshold, using NN-descent (Dong, Charikar and Li, 2011).

Neighbour lists are initialized from random-hyperplane LSH buckets. Each pass then runs a local join: a node's
forward and reverse neighbours are compared with each other, and each list keeps its top entries. A saturated
list, with every entry above the threshold, may be missing further links, so lists grow to hold all links plus
the best candidates below the threshold.

The graph is stored as an edge table, and large neighbourhoods are compared in tiles, so no task holds a whole
cluster. Nodes in a cluster share most of their neighbours, so only a few are used as pivots in each pass.

After each pass, recall is audited by brute force on newly sampled blocks of nodes, until enough of them have true
links or all have been audited. If recall is below target, the next pass also uses new, coarser LSH buckets. These
eventually amount to an exhaustive comparison, which guarantees termination.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    every,
    explode,
    expr,
    greatest,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    row_number,
    sequence,
    when,
    xxhash64,
)

from mergemart.llm.batches import find_run_bounds, iter_complete_groups
from mergemart.llm.sampling import hash_uniform
from mergemart.llm.vectors import hyperplane_hashes, normalize_vectors
from mergemart.operators.joins import lookup_join
from mergemart.session import IterationCheckpointer, materialize, written

_PIVOTS_PER_NEIGHBOURHOOD = 3
_BASE_PLANES = 7
_AUDIT_BLOCK_ROWS = 1024
_AUDIT_DOUBLINGS = 3
# If true recall is _AUDIT_MARGIN below the target, an audit passes with probability at most _AUDIT_RISK.
_AUDIT_MARGIN, _AUDIT_RISK = 0.08, 0.001
# A comparison group is either an LSH bucket within a scope or the neighbourhood of a pivot.
_GROUP_KEYS = ["owner", "group"]
_TILE_KEYS = [*_GROUP_KEYS, "low", "high"]


@dataclass(frozen=True)
class NNDescentConfig:
    """Configuration for an NN-descent search.

    Pairs with a cosine similarity of at least ``threshold`` are linked. Each node keeps all its links plus its top
    ``neighbours`` other edges. Neighbour lists are initialized from at least ``tables`` LSH tables with about
    ``bucket_size`` nodes per bucket, and a tile has about ``tile_size`` nodes per side. The search converges once
    the fraction of links added by a pass is at most ``settled_below`` and the audited recall reaches
    ``target_recall``. An audit starts with a sample of about ``audit_size`` nodes.
    """

    threshold: float = 0.93
    neighbours: int = 4
    tables: int = 8
    bucket_size: int = 128
    tile_size: int = 512
    settled_below: float = 0.01
    audit_size: int = 1000
    target_recall: float = 0.98

    @property
    def angle(self) -> float:
        """The maximum angle between two linked vectors."""
        return math.acos(self.threshold)

    @property
    def evidence(self) -> int:
        """The number of audited nodes with true links needed to meet the audit's margin and risk (Chernoff bound)."""
        target = self.target_recall
        min_recall = self.target_recall - _AUDIT_MARGIN
        if min_recall <= 0:
            return 1
        outcomes = [(target, min_recall), (1 - target, 1 - min_recall)]
        return math.ceil(
            -math.log(_AUDIT_RISK) / sum(p * math.log(p / q) for p, q in outcomes if p)
        )

    def tables_for(self, planes: int) -> int:
        """Return the table count that matches the ``_BASE_PLANES`` collision probability for a pair at the threshold."""
        collision_prob = 1 - self.angle / math.pi
        if planes <= _BASE_PLANES or collision_prob in (0, 1):
            return self.tables
        return math.ceil(
            self.tables
            * math.log1p(-(collision_prob**_BASE_PLANES))
            / math.log1p(-(collision_prob**planes))
        )

    def within(self, cosines: np.ndarray, tolerance: np.ndarray) -> np.ndarray:
        """Return whether each cosine meets the threshold after adding ``tolerance`` to the threshold angle."""
        # A cosine changes by less than its angle does, so only values close to the threshold can cross it.
        is_match = cosines >= self.threshold
        is_borderline = np.abs(cosines - self.threshold) < np.abs(tolerance)
        is_match[is_borderline] = (
            np.arccos(cosines[is_borderline].clip(-1, 1))
            <= self.angle + tolerance[is_borderline]
        )
        return is_match


@dataclass(frozen=True)
class NeighbourGraph:
    """Search result: ``(node, other, cosine, sure)`` links in both directions, and the recall of the final audit."""

    links: DataFrame
    recall: float
    passes: int


def find_links(
    nodes: DataFrame, descent: NNDescentConfig = NNDescentConfig()
) -> NeighbourGraph:
    """Find links among rows with a unique ``node``, a ``content`` digest, a ``scope``, a ``vector`` and a ``radius``.

    Only nodes in the same scope are compared. A node represents all vectors within the angle ``radius`` of its
    own. Two nodes are linked if any pair of their vectors could meet the threshold, and the link is ``sure`` if
    every pair must. ``nodes`` is read several times.
    """
    planes = (
        greatest(ceil(log2(F.count("*") / descent.bucket_size)), lit(0))
        .cast("int")
        .alias("planes")
    )
    scope_stats = materialize(
        nodes.groupBy("scope").agg(
            F.count("*").alias("size"), planes, F.min("node").alias("scope_id")
        )
    )
    n_nodes, max_planes = (
        scope_stats.agg(F.sum("size"), F.max("planes")).fillna(0).first()
    )
    table_counts = [descent.tables_for(planes) for planes in range(max_planes + 1)]
    scoped_nodes = lookup_join(nodes, scope_stats.drop("size"), ["scope"])
    checkpointer = IterationCheckpointer()
    graph = _refine_graph(
        None,
        _assign_lsh_buckets(scoped_nodes, table_counts, 0),
        nodes,
        descent,
        checkpointer,
    )
    n_links = graph.filter("is_link").count()
    failed_audits = 0
    audit_failed = False
    for iteration in count(1):
        groups = _build_neighbourhoods(graph, nodes, iteration)
        if audit_failed:
            groups = groups.unionByName(
                _assign_lsh_buckets(scoped_nodes, table_counts, failed_audits)
            )
        graph = _refine_graph(graph, groups, nodes, descent, checkpointer)
        links = graph.filter("is_link").drop("is_link", "fresh")
        prev_n_links, n_links = n_links, links.count()
        recall = _audit_recall(scoped_nodes, n_nodes, links, descent, iteration)
        audit_failed = recall < descent.target_recall
        failed_audits += audit_failed
        if (
            not audit_failed
            and n_links - prev_n_links <= descent.settled_below * n_links
        ):
            return NeighbourGraph(links, recall, iteration)


def _assign_lsh_buckets(
    nodes: DataFrame, table_counts: list[int], coarseness: int
) -> DataFrame:
    """Assign each node to one bucket in each of ``table_counts[planes]`` LSH tables by its hyperplane signature."""
    signatures = F.slice(
        hyperplane_hashes("vector", max(table_counts), seed=1 + coarseness),
        1,
        lit(table_counts)[col("planes")],
    )
    hashed = nodes.select("*", posexplode(signatures).alias("table", "sides"))
    hashed = hashed.withColumn("planes", greatest(col("planes") - coarseness, lit(0)))
    bucket = expr("sides & (shiftleft(1L, planes) - 1)") * max(table_counts) + col(
        "table"
    )
    # With no hyperplanes all tables are identical, so keep only the first.
    members = hashed.filter("planes > 0 OR table = 0")
    return members.select(col("scope_id").alias("owner"), bucket.alias("group"), "node")


def _build_neighbourhoods(graph: DataFrame, nodes: DataFrame, seed: int) -> DataFrame:
    """Build one group per pivot, containing the pivot and its forward and reverse neighbours.

    A node can be a pivot if it has links or its neighbourhood changed. Nodes with many links are downsampled
    to a few pivots per cluster, which keeps the cost proportional to the number of links.
    """
    # Links are already stored in both directions, so only the other edges need reversing.
    reverse_edges = graph.filter("NOT is_link").selectExpr(
        "other AS owner", "node", "is_link", "fresh"
    )
    adjacency = graph.selectExpr(
        "node AS owner", "other AS node", "is_link", "fresh"
    ).union(reverse_edges)
    owner_stats = adjacency.groupBy("owner").agg(
        count_if("is_link").alias("links"), bool_or("fresh").alias("changed")
    )
    random_draws = nodes.select(
        col("node").alias("owner"), hash_uniform("content", lit(seed)).alias("draw")
    )
    candidates = owner_stats.join(random_draws, "owner")
    pivots = candidates.filter(
        f"(changed OR links > 0) AND draw * links <= {_PIVOTS_PER_NEIGHBOURHOOD}"
    ).select("owner")
    with_pivot = explode(array("owner", "node")).alias("node")
    members = lookup_join(adjacency, pivots, ["owner"], "semi").select(
        "owner", with_pivot
    )
    return members.distinct().withColumn("group", lit(-1).cast("long"))


def _refine_graph(
    graph: DataFrame | None,
    groups: DataFrame,
    nodes: DataFrame,
    descent: NNDescentConfig,
    checkpointer: IterationCheckpointer,
) -> DataFrame:
    """Update the neighbour lists by comparing each group's members. Group sizes are computed before joining vectors."""
    n_blocks = ceil(F.count("*") / descent.tile_size).alias("blocks")
    with written(groups) as members, written(
        members.groupBy(_GROUP_KEYS).agg(n_blocks).filter("blocks > 1")
    ) as large_groups:
        with_block_counts = lookup_join(members, large_groups, _GROUP_KEYS).fillna(
            {"blocks": 1}
        )
        vectors = nodes.select("node", "content", "vector", "radius")
        edges = _compare_within_groups(
            lookup_join(with_block_counts, vectors, ["node"], "inner"), descent
        ).withColumn("fresh", lit(True))
        if graph is not None:
            edges = edges.unionByName(graph.withColumn("fresh", lit(False)))
        return checkpointer.write(_prune_edges(edges, descent))


def _compare_within_groups(members: DataFrame, descent: NNDescentConfig) -> DataFrame:
    """Return the best edges in each group. Members are hashed into blocks, and each pair of blocks forms a tile."""
    with_block = members.withColumn("block", pmod(xxhash64("content"), col("blocks")))
    block_pairs = with_block.withColumn(
        "partner", explode(sequence(lit(0), col("blocks") - 1))
    )
    tile_coords = [
        least("block", "partner").alias("low"),
        greatest("block", "partner").alias("high"),
    ]
    tiles = block_pairs.select(
        *_GROUP_KEYS, *tile_coords, "block", "node", "vector", "radius"
    ).repartition(*_TILE_KEYS)
    return tiles.sortWithinPartitions(*_TILE_KEYS).mapInArrow(
        partial(_compare_tiles, descent=descent),
        "node long, other long, cosine float, is_link boolean, sure boolean",
    )


def _prune_edges(edges: DataFrame, descent: NNDescentConfig) -> DataFrame:
    """Keep each node's links and its top-k other edges. An edge is ``fresh`` if it was not in the previous graph."""
    aggregations = [F.max(name).alias(name) for name in ("cosine", "is_link", "sure")]
    merged = edges.groupBy("node", "other").agg(
        *aggregations, every("fresh").alias("fresh")
    )
    # Give each link its own window partition to avoid shuffling all of a node's links to one task.
    link_key = when(col("is_link"), col("other"))
    rank = row_number().over(
        Window.partitionBy("node", link_key).orderBy(desc("cosine"), "other")
    )
    return (
        merged.withColumn("rank", rank)
        .filter(col("rank") <= descent.neighbours)
        .drop("rank")
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], descent: NNDescentConfig
) -> Iterator[pa.RecordBatch]:
    for batch, bounds in iter_complete_groups(batches, _TILE_KEYS):
        nodes, radii, block, low, high = (
            batch[name].to_numpy()
            for name in ("node", "radius", "block", "low", "high")
        )
        unit_vectors = normalize_vectors(batch["vector"])
        sizes = np.diff(bounds)
        # Compare tiles of the same size with a batched matrix multiplication.
        for size in np.unique(sizes):
            tile_rows = bounds[:-1][sizes == size, None] + np.arange(size)
            for members in np.array_split(
                tile_rows, -(-tile_rows.size * size // descent.tile_size**2)
            ):
                row_idx = members[:, :, None]
                col_idx = members[:, None, :]
                is_candidate = (row_idx != col_idx) & (
                    (block[row_idx] != block[col_idx]) | (low == high)[row_idx]
                )
                products = unit_vectors[members] @ unit_vectors[members].swapaxes(1, 2)
                cosines = np.where(
                    is_candidate, np.maximum(products, products.swapaxes(1, 2)), -np.inf
                )
                is_link = descent.within(cosines, radii[row_idx] + radii[col_idx])
                kth = min(descent.neighbours, size)
                edge_idx = np.nonzero(
                    is_candidate
                    & (
                        is_link
                        | (cosines >= np.partition(cosines, -kth)[:, :, -kth, None])
                    )
                )
                left = members[edge_idx[0], edge_idx[1]]
                right = members[edge_idx[0], edge_idx[2]]
                is_certain = descent.within(
                    cosines[edge_idx], -radii[left] - radii[right]
                )
                edges = [
                    nodes[left],
                    nodes[right],
                    cosines[edge_idx].astype(np.float32),
                    is_link[edge_idx],
                    is_certain,
                ]
                yield pa.record_batch(
                    edges, ["node", "other", "cosine", "is_link", "sure"]
                )


def _audit_recall(
    nodes: DataFrame,
    n_nodes: int,
    links: DataFrame,
    descent: NNDescentConfig,
    seed: int,
) -> float:
    """Return the mean per-node recall over a sample of nodes, or 1 if none of the ``n_nodes`` has a true link.

    Nodes are weighted equally so that one large cluster cannot mask missed pairs. Nodes with no true links are
    excluded, so more blocks are sampled when links are rare. Blocks are sent to the tasks one at a time.
    """
    candidates = nodes.select("node", "scope_id", "vector", "radius")
    sample_position = pmod(xxhash64("content", lit(-seed)), lit(n_nodes))
    # Rounding varies with matrix shape, so do not count pairs exactly at the threshold as misses.
    strict_config = replace(descent, threshold=min(1.0, descent.threshold + 1e-12))
    found_counts = links.groupBy("node").count()
    node_recall = least(coalesce("count", lit(0)) / col("n"), lit(1.0))
    recalls, end = [], 0
    for block in count():
        if end >= n_nodes or len(recalls) >= descent.evidence:
            return round(math.fsum(recalls) / len(recalls), 6) if recalls else 1.0
        start = end
        end = end + (descent.audit_size << min(block, _AUDIT_DOUBLINGS))
        sample = (
            nodes.filter(sample_position.between(start, end - 1))
            .select(candidates.columns)
            .toArrow()
            .sort_by("scope_id")
        )
        true_counts = candidates.mapInArrow(
            partial(_count_true_links, sample=sample, descent=strict_config),
            "node long, n long",
        )
        audited = (
            true_counts.groupBy("node")
            .agg(F.sum("n").alias("n"))
            .join(found_counts, "node", "left")
        )
        recalls += [row[0] for row in audited.select(node_recall).collect()]


def _count_true_links(
    batches: Iterator[pa.RecordBatch], sample: pa.Table, descent: NNDescentConfig
) -> Iterator[pa.RecordBatch]:
    def to_arrays(rows: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
        return [
            *(rows[name].to_numpy() for name in ("node", "scope_id", "radius")),
            normalize_vectors(rows["vector"]),
        ]

    query_nodes, query_scopes, query_radii, query_vectors = to_arrays(sample)
    counts = np.zeros(len(query_nodes), np.int64)
    bounds = np.union1d(
        find_run_bounds(query_scopes), np.arange(0, len(query_nodes), _AUDIT_BLOCK_ROWS)
    )
    for batch in batches:
        for offset in range(0, batch.num_rows, _AUDIT_BLOCK_ROWS):
            nodes, scopes, radii, unit_vectors = to_arrays(
                batch.slice(offset, _AUDIT_BLOCK_ROWS)
            )
            width = min(unit_vectors.shape[1], query_vectors.shape[1])
            for start, end in pairwise(bounds):
                in_scope = scopes == query_scopes[start]
                cosines = (
                    query_vectors[start:end, :width] @ unit_vectors[in_scope, :width].T
                )
                is_link = descent.within(
                    cosines, query_radii[start:end, None] + radii[in_scope]
                )
                counts[start:end] += (
                    is_link & (query_nodes[start:end, None] != nodes[in_scope])
                ).sum(axis=1)
    yield pa.record_batch({"node": query_nodes[counts > 0], "n": counts[counts > 0]})
