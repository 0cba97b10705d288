"""Cluster near duplicates using connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from mergemart.operators.graphs import connected_components
from mergemart.operators.joins import lookup_join


def union_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of each index pair. ``labels`` maps each index to the lowest index in its component."""
    labels = labels.copy()
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(labels, parent_labels := labels[labels]):
            labels = parent_labels
    return labels


def with_clusters(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add two columns to each ``(node, first_id)`` row: ``cluster``, the lowest node in its connected
    component, and ``component_id``, the lowest ``first_id`` in that component.

    ``edges`` contains node pairs with ``high > low``. Both DataFrames are read several times.
    """
    components = connected_components(edges)
    connected_nodes = components.join(nodes.select("node", "first_id"), "node")
    component_ids = connected_nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labelled = nodes.join(
        lookup_join(components, component_ids, ["component"]), "node", "left"
    )
    cluster_cols = {
        "cluster": coalesce("component", "node"),
        "component_id": coalesce("component_id", "first_id"),
    }
    return labelled.withColumns(cluster_cols).drop("component")
