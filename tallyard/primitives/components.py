"""Connected components using alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It
never increases the edge count, and each iteration shortens a path by a constant factor.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.primitives.batches import Batches, map_batches
from tallyard.primitives.keyed import join_lookup
from tallyard.sources.scratch import releases_stages, stage


@releases_stages
def connected_components(links: DataFrame) -> DataFrame:
    """Map each node to its component's root (smallest node), given a two-column edge list.

    Roots, and therefore all isolated nodes, have no row in the result.
    """
    endpoint_cols = links.columns
    oriented_edges = links.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("lower")
    )
    edges = stage(
        _contract_edges_per_batch(oriented_edges.where(F.col("node") != F.col("lower")))
    )
    while not _is_stars(edges):
        edges = stage(_contract_edges_per_batch(_small_star(_large_star(edges))))
    return edges


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("lower").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _min_neighbours(links).withColumnRenamed("node", "lower")
    joined = join_lookup(links, min_neighbours, ["lower"])
    return joined.select("node", F.coalesce("lowest", "lower").alias("lower"))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    node = F.when(F.col("lower") == F.col("lowest"), F.col("node")).otherwise(
        F.col("lower")
    )
    joined = join_lookup(links, _min_neighbours(links), ["node"])
    return joined.select(node.alias("node"), F.col("lowest").alias("lower")).distinct()


def compute_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-root nodes of an in-memory graph and the smallest node of their components."""
    nodes, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_roots = np.flatnonzero(parents != np.arange(len(nodes)))
    return nodes[non_roots], nodes[parents[non_roots]]


def _contract_edges_per_batch(links: DataFrame) -> DataFrame:
    """Contract components locally within each Arrow batch to reduce the number of iterations."""

    def contract_edges(batches: Batches) -> Batches:
        for batch in batches:
            endpoints = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            )
            yield pa.record_batch(
                list(compute_star_edges(*endpoints)), schema=batch.schema
            )

    return map_batches(links, contract_edges, links.schema)


def _is_stars(links: DataFrame) -> bool:
    """Return whether the graph is a star forest: each non-root node is in exactly one edge."""
    endpoints = links.select(
        F.posexplode(F.array("node", "lower")).alias("side", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), F.count("*").alias("links")
    )
    return degrees.where((F.col("side") == 0) & (F.col("links") > 1)).isEmpty()
