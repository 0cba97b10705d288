"""Near-duplicate detection for embeddings: cosine similarity links, link counts and connected components.

``neighbours`` finds the links with NN-descent. A group of m duplicates has O(m^2) links, so large groups are
collapsed first. Identical vectors are deduplicated into one point. In dense regions, points within half the
threshold angle of a common centre form a ball: by the triangle inequality they are all linked, so they only
need to be counted. The search runs on balls, most of which hold a single point, and individual points are
compared only when the link between two balls is uncertain.

The search shuffles each ball's centre many times, so centres are quantized to one byte per component. The radius
is increased by the angular quantization error, so any pair that quantization could misclassify is marked
uncertain and compared exactly.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    array,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    expr,
    first,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sha2,
    size,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from mergemart.llm.batches import iter_complete_groups
from mergemart.llm.clusters import with_clusters
from mergemart.llm.neighbours import NNDescentConfig, find_links
from mergemart.llm.vectors import (
    cosine,
    hyperplane_hashes,
    quantize_vector,
    normalize_vectors,
)
from mergemart.operators.joins import lookup_join
from mergemart.session import materialize

_BALL_LSH_PLANES = 16
# Angle added to each radius to absorb floating-point rounding error.
_ROUNDING_TOLERANCE = 1e-7
_TILE_KEYS = ["host", "host_block", "guest_block"]


def cluster_embeddings(
    df: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str | None = "label",
    descent: NNDescentConfig = NNDescentConfig(),
    crowd_size: int = 32,
) -> DataFrame:
    """Return the key, ``n_links``, ``component_id``, ``kept`` and the search's ``audited_recall`` for each row.

    Rows with the same label (all rows if ``label`` is ``None``) are linked by double-precision cosine similarity.
    ``n_links`` is the number of other rows linked directly, ``component_id`` is the minimum key in the connected
    component, and ``kept`` is true if that is the row's own key. Balls are built from LSH buckets with more than
    ``crowd_size`` points.

    A row has no links if its label is null, or if its vector is null, empty, zero or has a null or non-finite
    component. Vectors of different lengths are never linked. Duplicate rows are preserved and linked to each other.
    A row with a null key can be linked but is never marked ``kept``. Other columns are ignored.
    """
    prepared = _with_scope_and_digest(df, key, vector, label)
    deduplicated = (
        prepared.filter(isnotnull("content"))
        .groupBy("content")
        .agg(
            F.min("id").alias("first_id"),
            count("*").alias("copies"),
            first("scope").alias("scope"),
            first("vector").alias("vector"),
        )
    )
    # Materializing makes the generated IDs stable. Random choices use the content digest, so IDs do not affect results.
    points = materialize(
        deduplicated.withColumn("point", monotonically_increasing_id())
    )
    members = materialize(_assign_to_balls(points, descent, crowd_size))
    balls = materialize(_build_balls(members, points))
    graph = find_links(balls, descent)

    certain_links = lookup_join(
        graph.links.filter("sure"),
        balls.selectExpr("node AS other", "copies"),
        ["other"],
        "inner",
    )
    verified_counts = materialize(
        _count_uncertain_links(graph.links.filter("NOT sure"), members, points, descent)
    )
    verified_links = verified_counts.filter("node != other").select(
        greatest("node", "other"), least("node", "other")
    )
    links = (
        certain_links.filter("node > other")
        .select("node", "other")
        .union(verified_links.distinct())
        .toDF("high", "low")
    )
    clusters = with_clusters(balls.select("node", "first_id", "copies"), links)
    per_ball = clusters.join(
        certain_links.groupBy("node").agg(F.sum("copies").alias("by_ball")),
        "node",
        "left",
    )
    per_point = verified_counts.groupBy("point").agg(F.sum("copies").alias("by_point"))
    link_stats = lookup_join(
        members.select("content", "point", "node"), per_ball, ["node"]
    ).join(per_point, "point", "left")

    default_counts = {"copies": 1, "by_ball": 0, "by_point": 0}
    component_id = coalesce("component_id", "id")
    return (
        lookup_join(prepared.select("id", "content"), link_stats, ["content"])
        .fillna(default_counts)
        .select(
            col("id").alias(key),
            expr("copies - 1 + by_ball + by_point").alias("n_links"),
            component_id.alias("component_id"),
            coalesce(component_id == col("id"), lit(False)).alias("kept"),
            lit(graph.recall).alias("audited_recall"),
        )
    )


def _with_scope_and_digest(
    df: DataFrame, key: str, vector: str, label: str | None
) -> DataFrame:
    """Compute each row's comparison ``scope`` and ``content`` digest. The digest is null for unlinkable rows."""
    vector_col = col(vector)
    label_col = col(label) if label else lit(0)
    is_finite = forall(
        vector_col,
        lambda value: coalesce(F.abs(value.cast("double")) < float("inf"), lit(False)),
    )
    is_valid = (
        label_col.isNotNull() & is_finite & exists(vector_col, lambda value: value != 0)
    )
    return df.select(
        col(key).alias("id"),
        when(is_valid, unhex(sha2(to_json(struct(label_col, vector_col)), 224))).alias(
            "content"
        ),
        struct(label_col.alias("label"), size(vector_col).alias("dimensions")).alias(
            "scope"
        ),
        vector_col.alias("vector"),
    )


def _assign_to_balls(
    points: DataFrame, descent: NNDescentConfig, crowd_size: int
) -> DataFrame:
    """Assign each point to a ball, adding the centre ``node`` and the point's ``angle`` to that centre.

    Each dense bucket of a fine-grained LSH has a leader. A point's candidate centres are the leaders of all buckets
    containing one of its own leaders, and it joins the lowest-ranked candidate in range. This keeps a tight group
    in a single ball even if hyperplanes split it.
    """
    signatures = posexplode(hyperplane_hashes("vector", descent.tables, seed=0)).alias(
        "table", "sides"
    )
    hashed = points.select(
        "point", "scope", xxhash64("content").alias("rank"), signatures
    )
    bucket = xxhash64("scope", "table", col("sides") % (1 << _BALL_LSH_PLANES)).alias(
        "bucket"
    )
    entries = hashed.select("point", "rank", bucket)
    bucket_stats = entries.groupBy("bucket").agg(
        min_by("point", "rank").alias("leader"), count("*").alias("size")
    )
    leaders = materialize(bucket_stats.filter(col("size") > crowd_size).drop("size"))
    point_leaders = materialize(
        lookup_join(entries, leaders, ["bucket"], "inner")
        .select("point", "leader")
        .distinct()
    )
    candidates = (
        lookup_join(
            point_leaders, point_leaders.toDF("leader", "node"), ["leader"], "inner"
        )
        .select("point", "node")
        .distinct()
    )

    centres = points.selectExpr(
        "point AS node", "xxhash64(content) AS rank", "vector AS centre"
    )
    pairs = lookup_join(
        candidates.join(points.select("point", "vector"), "point"),
        centres,
        ["node"],
        "inner",
    )
    angles = pairs.select(
        "point",
        "rank",
        "node",
        (acos(cosine("vector", "centre")) + _ROUNDING_TOLERANCE).alias("angle"),
    )
    in_range = angles.filter(col("angle") <= descent.angle / 2)
    assignments = in_range.groupBy("point").agg(
        *[min_by(name, "rank").alias(name) for name in ("node", "angle")]
    )
    members = points.drop("scope", "vector").join(assignments, "point", "left")
    return members.withColumn("node", coalesce("node", "point")).fillna({"angle": 0.0})


def _build_balls(members: DataFrame, points: DataFrame) -> DataFrame:
    summary = members.groupBy("node").agg(
        F.min("first_id").alias("first_id"),
        F.sum("copies").alias("copies"),
        F.max("angle").alias("radius"),
    )
    balls = summary.join(
        points.selectExpr("point AS node", "content", "scope", "vector"), "node"
    )
    quantized_cols = {
        "vector": col("centre.vector"),
        "radius": col("radius") + col("centre.angle") + _ROUNDING_TOLERANCE,
    }
    return (
        balls.withColumn("centre", quantize_vector("vector"))
        .withColumns(quantized_cols)
        .drop("centre")
    )


def _count_uncertain_links(
    uncertain_links: DataFrame,
    members: DataFrame,
    points: DataFrame,
    descent: NNDescentConfig,
) -> DataFrame:
    """Resolve uncertain links exactly, returning partial link counts (``copies``) per ``point`` of ball ``node``.

    In each pair of balls, the larger is the host (``other``) and the smaller is the guest. Host and guest points are
    hashed into separate blocks, and each pair of blocks is compared as a tile, so point pairs never become rows.
    """
    sizes = members.groupBy("node").agg(count("*").alias("size"))
    pairs = lookup_join(
        uncertain_links.selectExpr("node", "other AS host"), sizes, ["node"], "inner"
    )
    pairs = lookup_join(pairs, sizes.toDF("host", "host_size"), ["host"], "inner")
    # Links appear in both directions. Keep only one, since a tile produces counts for both sides.
    unique_pairs = materialize(
        pairs.filter("size < host_size OR (size = host_size AND node < host)")
    )
    hosts = unique_pairs.groupBy("host").agg(
        ceil(F.max("host_size") / descent.tile_size).alias("host_blocks"),
        ceil(F.sum("size") / descent.tile_size).alias("guest_blocks"),
    )
    balls = lookup_join(unique_pairs.select("host", "node"), hosts, ["host"], "inner")
    balls = balls.unionByName(hosts.withColumn("node", col("host")))
    ball_points = balls.join(
        members.select("node", "point", "content", "copies"), "node"
    )
    ball_points = lookup_join(
        ball_points, points.select("point", "vector"), ["point"], "inner"
    )

    content_hash = xxhash64("content")
    is_host = col("node") == col("host")
    for side, is_on_side in (("host", is_host), ("guest", ~is_host)):
        n_blocks = col(f"{side}_blocks")
        block_ids = when(is_on_side, array(pmod(content_hash, n_blocks))).otherwise(
            sequence(lit(0), n_blocks - 1)
        )
        ball_points = ball_points.withColumn(f"{side}_block", explode(block_ids))
    tiles = ball_points.select(
        *_TILE_KEYS, "point", "node", "copies", "vector"
    ).repartition(*_TILE_KEYS)
    return tiles.sortWithinPartitions(*_TILE_KEYS).mapInArrow(
        partial(_count_links_in_tiles, threshold=descent.threshold),
        "point long, node long, other long, copies long",
    )


def _count_links_in_tiles(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch, bounds in iter_complete_groups(batches, _TILE_KEYS):
        points, nodes, hosts, copies = (
            batch[name].to_numpy() for name in ("point", "node", "host", "copies")
        )
        unit_vectors, is_host, counts = (
            normalize_vectors(batch["vector"]),
            nodes == hosts,
            np.zeros(batch.num_rows, np.int64),
        )
        for start, end in pairwise(bounds):
            host_idx = start + np.flatnonzero(is_host[start:end])
            guest_idx = start + np.flatnonzero(~is_host[start:end])
            is_link = (unit_vectors[host_idx] @ unit_vectors[guest_idx].T).clip(
                -1, 1
            ) >= threshold
            counts[host_idx], counts[guest_idx] = (
                is_link @ copies[guest_idx],
                copies[host_idx] @ is_link,
            )
        output_cols = [column[counts > 0] for column in (points, nodes, hosts, counts)]
        yield pa.record_batch(output_cols, ["point", "node", "other", "copies"])
