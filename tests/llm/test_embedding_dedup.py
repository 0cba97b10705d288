"""Test NN-descent embedding deduplication against brute-force pairwise comparison."""

import numpy as np

from mergemart.llm import embedding_dedup, neighbours
from mergemart.llm.embedding_dedup import cluster_embeddings
from mergemart.llm.neighbours import NNDescentConfig, find_links
from tests.helpers import create_dataframe, values
from tests.llm.corpus import reference_connected_components, with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def embeddings(spark, vectors):
    """Return an embeddings DataFrame and each vector's expected link count and component ID.

    Every 50th vector has label 1; the rest have label 0.
    """
    vec_ids = range(len(vectors))
    labels = (np.arange(len(vectors)) % 50 == 49).astype(int)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    component_ids = reference_connected_components(
        vec_ids, lambda left, right: adjacency[left, right]
    )
    df = create_dataframe(
        spark, EMBEDDINGS_SCHEMA, zip(vec_ids, vectors.tolist(), labels.tolist())
    )
    return (
        df,
        adjacency.sum(axis=1),
        np.array([component_ids[vec_id] for vec_id in vec_ids]),
    )


def get_max_output_rows(plan):
    """Return the largest output row count of any operator in an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return get_max_output_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return get_max_output_rows(plan.plan())
    metric = plan.metrics().get("numOutputRows")
    children = plan.children()
    child_max_rows = [
        get_max_output_rows(children.apply(index)) for index in range(children.size())
    ]
    return max([metric.get().value() if metric.isDefined() else 0, *child_max_rows])


def test_refines_poor_initial_graph_to_high_recall_without_false_positives(spark):
    rng = np.random.default_rng(0)
    sizes_and_spreads = [(150, 0.05), (60, 0.27), *[(2, 0.2)] * 60, *[(1, 0)] * 200]
    clusters = [
        rng.normal(size=24) + spread * rng.normal(size=(size, 24))
        for size, spread in sizes_and_spreads
    ]
    df, expected_links, expected_components = embeddings(
        spark, np.vstack([*clusters, clusters[0][:5]])
    )

    result = cluster_embeddings(
        df,
        descent=NNDescentConfig(tables=3, bucket_size=32, tile_size=64),
        crowd_size=1000,
    )
    vec_ids, n_links, components, is_kept, recall = np.array(values(result)).T
    assert (
        n_links <= expected_links
    ).all() and n_links.sum() >= 0.99 * expected_links.sum()
    assert (
        abs(
            recall[0]
            - np.mean(n_links[expected_links > 0] / expected_links[expected_links > 0])
        )
        < 0.005
        and recall[0] >= 0.98
    )
    assert np.mean(components == expected_components) >= 0.98
    assert (is_kept == (vec_ids == components)).all()


def test_finds_rare_links_when_audit_sample_contains_none(spark):
    rng, vectors = np.random.default_rng(3), []
    for _ in range(4):
        base, orthogonal = np.linalg.qr(rng.normal(size=(64, 2))).Q.T
        vectors += [base, 0.935 * base + np.sqrt(1 - 0.935**2) * orthogonal]
    df, expected_links, _ = embeddings(
        spark, np.vstack([vectors, rng.normal(size=(400, 64))])
    )
    result = cluster_embeddings(
        df,
        descent=NNDescentConfig(neighbours=1, tables=1, bucket_size=32, audit_size=30),
    )
    _, n_links, recall = np.array(
        values(result, "vec_id", "n_links", "audited_recall")
    ).T
    assert expected_links.sum() == 8 and (recall == 1).all()
    assert n_links.tolist() == expected_links.tolist()


def test_lsh_collision_rate_at_threshold_stays_high_in_large_scopes(spark):
    rng = np.random.default_rng(4)
    rows = []
    plane_counts = (7, 13, 17)
    for n_planes in plane_counts * 200:
        base, orthogonal = np.linalg.qr(rng.normal(size=(64, 2))).Q.T
        for vector in (base, 0.93 * base + np.sqrt(1 - 0.93**2) * orthogonal):
            rows.append((len(rows), n_planes, n_planes, vector.tolist()))
    nodes = create_dataframe(
        spark, "node bigint, scope_id bigint, planes int, vector array<double>", rows
    )
    buckets = neighbours._assign_lsh_buckets(
        nodes, [NNDescentConfig().tables_for(n_planes) for n_planes in range(18)], 0
    )
    pairs = buckets.selectExpr("owner", "group", "node DIV 2 AS pair")
    colliding_pairs = (
        pairs.groupBy(pairs.columns)
        .count()
        .filter("count = 2")
        .select("owner", "pair")
        .distinct()
    )
    assert values(
        colliding_pairs.groupBy("owner").count().filter("count >= 190"), "owner"
    ) == [(n_planes,) for n_planes in plane_counts]


def test_dense_cluster_link_counts_are_exact_without_materialising_pairs(
    spark, monkeypatch
):
    rng, graphs = np.random.default_rng(1), []

    def make_cluster(degrees, size):
        centre = np.pad(
            [np.cos(np.radians(degrees)), np.sin(np.radians(degrees))], (0, 22)
        )
        return centre + 0.015 * rng.normal(size=(size, 24))

    def find_links_spy(*args):
        graphs.append(find_links(*args))
        return graphs[-1]

    # Similarities to the first cluster straddle the threshold for the second cluster and one of the singletons.
    clusters = [
        make_cluster(0, 600),
        make_cluster(21, 100),
        *[make_cluster(degrees, 1) for degrees in (-12, -21, -90)],
    ]
    df, expected_links, expected_components = embeddings(
        spark, np.vstack([*clusters, clusters[1][:5]])
    )
    monkeypatch.setattr(embedding_dedup, "find_links", find_links_spy)
    _, n_links, components = np.array(
        values(cluster_embeddings(df), "vec_id", "n_links", "component_id")
    ).T
    assert (n_links == expected_links).all() and (
        components == expected_components
    ).all()
    assert graphs[0].links.count() < expected_links.sum() / 1000


def test_uncertain_link_counts_are_exact_without_materialising_pairs(spark):
    rng = np.random.default_rng(5)
    ball_ids = np.repeat([0, 1, 2], [300, 300, 7])
    angles = np.radians(
        np.array([0, 21, -21])[ball_ids] + rng.normal(size=len(ball_ids))
    )
    unit_vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    copies = rng.integers(1, 4, len(ball_ids))
    rows = zip(
        range(len(ball_ids)), ball_ids.tolist(), copies.tolist(), unit_vectors.tolist()
    )
    points = create_dataframe(
        spark, "point bigint, node bigint, copies bigint, vector array<double>", rows
    )
    members = points.selectExpr("point", "node", "copies", "string(point) AS content")
    uncertain_pairs = create_dataframe(
        spark, "node bigint, other bigint", [(0, 1), (1, 0), (0, 2), (2, 0)]
    )

    link_counts = embedding_dedup._count_uncertain_links(
        uncertain_pairs, members, points, NNDescentConfig(tile_size=64)
    )
    point_ids, _, _, n_links = np.array(link_counts.collect()).T
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (
        ball_ids[:, None] != ball_ids
    )
    assert (np.bincount(point_ids, n_links, len(ball_ids)) == adjacency @ copies).all()
    assert (
        0
        < get_max_output_rows(link_counts._jdf.queryExecution().executedPlan())
        < 300 * 300 / 10
    )


def test_near_threshold_pairs_use_exact_cosine_similarity(spark):
    rng, vectors = np.random.default_rng(2), []
    for cosine in [0.93 + 1e-9, 0.93 - 1e-9] * 10:
        base, orthogonal = np.linalg.qr(rng.normal(size=(24, 2))).Q.T
        vectors += [base, cosine * base + np.sqrt(1 - cosine**2) * orthogonal]
    actual = values(
        cluster_embeddings(embeddings(spark, np.array(vectors))[0]), "vec_id", "n_links"
    )
    assert [n_links for _, n_links in actual] == [1, 1, 0, 0] * 10


def test_does_not_link_invalid_vectors_or_across_labels(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    rows = [(100 + index, vector, 0) for index, vector in enumerate(invalid_vectors)]
    rows += [
        (1, [1.0, 0.0], 0),
        (1, [1.0, 0.0], 0),
        (None, [1e-200, 0.0], 0),
        (3, [1e200, 1e199], 0),
    ]
    rows += [(4, [1.0, 0.0], 1), (5, [1.0, 0.0], None), (6, [1.0, 0.0], None)]
    rows += [(7, [1.0, 0.0, 0.0], 0), (8, [-1.0, 0.0], 0)]
    clusters = cluster_embeddings(
        with_conflicting_columns(create_dataframe(spark, EMBEDDINGS_SCHEMA, rows))
    )
    actual = values(clusters, "vec_id", "n_links", "component_id", "kept")
    assert actual[:4] == [
        (None, 3, 1, False),
        (1, 3, 1, True),
        (1, 3, 1, True),
        (3, 3, 1, False),
    ]
    assert actual[4:] == [
        (vec_id, 0, vec_id, True) for vec_id in (*range(4, 9), *range(100, 112))
    ]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_embeddings(create_dataframe(spark, EMBEDDINGS_SCHEMA, [])).isEmpty()
