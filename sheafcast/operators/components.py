"""Distributed connected components for graphs of any size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, isnotnull, least

from sheafcast.operators.joins import join_salted, salt_bitmask
from sheafcast.runtime import stage


def connected_components(graph_df: DataFrame) -> DataFrame:
    """Given an edge list with two id columns, return (node, root), where root is the smallest reachable id.

    Root nodes are omitted. Edges with a null endpoint, self-loops and duplicate edges are ignored.

    Every edge points from the larger id to the smaller. Each iteration contracts the edges of each batch
    into stars, then points every node at its grandparent. These are the small-star and large-star
    steps of Kiveris et al., "Connected Components in MapReduce and Beyond": the edge count never
    grows, and the number of iterations is logarithmic in the longest path. Each iteration is staged
    in the shared directory.
    """
    src, dst = (graph_df[name].cast("long") for name in graph_df.columns)
    edges_df = graph_df.filter(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("parent")
    )
    while True:
        sorted_df = edges_df.hint("rebalance", "node").sortWithinPartitions(
            "node", "parent"
        )
        edges_df = stage(
            sorted_df.mapInArrow(_contract_to_stars, "node long, parent long"), "stars"
        )
        non_star_df = stage(_find_non_star_nodes(edges_df), "inner-nodes")
        if non_star_df.isEmpty():
            return edges_df.toDF("node", "root")
        joined_df = join_salted(edges_df, non_star_df, ["parent"], "node", "left")
        edges_df = joined_df.select(
            "node", coalesce("grandparent", "parent").alias("parent")
        )


def local_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Compute each node's root in memory. Nodes are numbered from 0; edge ``i`` connects ``src[i]`` and ``dst[i]``."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def _find_non_star_nodes(edges_df: DataFrame) -> DataFrame:
    """Find nodes with multiple parents, or a parent and a child. Without them, the graph is a set of disjoint stars."""
    parents_df = edges_df.select("parent", col("node").alias("child"))
    children_df = edges_df.select(
        col("node").alias("parent"), col("parent").alias("above")
    )
    endpoints_df = parents_df.unionByName(children_df, allowMissingColumns=True)
    nodes_df = endpoints_df.groupBy("parent").agg(
        F.min("above").alias("grandparent"),
        count("*").alias("degree"),
        salt_bitmask("child"),
    )
    return nodes_df.filter(isnotnull("grandparent") & (col("degree") > 1)).drop(
        "degree"
    )


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each batch of sorted edges into stars, carrying over the last node as its edges may span batches."""
    carryover = np.empty((2, 0), np.int64)
    for batch in batches:
        edges = np.hstack([carryover, [column.to_numpy() for column in batch.columns]])
        ids, endpoints = np.unique(edges, return_inverse=True)
        roots = ids[local_connected_components(len(ids), *endpoints.reshape(2, -1))]
        stars = np.stack([ids, roots])[:, ids != roots]
        carryover = stars[:, -1:]
        yield pa.record_batch(list(stars[:, :-1]), ["node", "parent"])
    yield pa.record_batch(list(carryover), ["node", "parent"])
