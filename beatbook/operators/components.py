"""Connected components of a graph given as an edge list.

Large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014)
shorten every path by a constant factor, so even long paths need few iterations. They use aggregates
and joins rather than adjacency lists, so a high-degree node's edges do not have to fit in one task.
Between steps each task also contracts its local edges, which resolves most components early.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook.storage.scratch import materialize

# Number of Arrow batches a task contracts at a time; this bounds its memory use.
_BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Return every non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` must have two non-null columns of the same type, either string or integer.
    """
    endpoint_cols = edges.columns
    links = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    while True:
        links = links.filter("node != root").distinct()
        links = materialize(links.mapInArrow(_contract_edges, links.schema))
        if _is_star_forest(links):
            return links
        links = _small_star(_large_star(links))


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every child node has exactly one edge, to a root that has no parent."""
    endpoints_df = links.selectExpr(
        "stack(2, node, true, root, false) AS (node, is_child)"
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.count("*").alias("links"), F.bool_or("is_child").alias("is_child")
    )
    return degrees_df.filter("is_child AND links > 1").isEmpty()


def _large_star(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to its smallest neighbour."""
    joined_df = links.join(
        _join_min_neighbours(links).toDF("via", "least"),
        F.col("root") == F.col("via"),
        "left",
    )
    return joined_df.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    joined_df = links.join(_join_min_neighbours(links), "node")
    return joined_df.selectExpr("if(root = least, node, root) AS node", "least AS root")


def _join_min_neighbours(links: DataFrame) -> DataFrame:
    """Return the smallest neighbour of each ``node``.

    The result is materialized because Spark splits a high-degree node's edges across tasks only in a
    join of two plain shuffles.
    """
    return materialize(links.groupBy("node").agg(F.min("root").alias("least")))


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each chunk of edges with direct edges to the smallest node of each component in that chunk."""
    while chunk := list(itertools.islice(batches, _BATCHES_PER_CHUNK)):
        links = pa.Table.from_batches(chunk)
        nodes = (
            pa.chunked_array(links["node"].chunks + links["root"].chunks)
            .unique()
            .sort()
        )
        endpoints = [
            pc.index_in(links[column], nodes).to_numpy() for column in ("node", "root")
        ]
        roots = find_component_roots(len(nodes), *endpoints)
        children = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            {"node": nodes.take(children), "root": nodes.take(roots[children])}
        )


def find_component_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in the component of each node from 0 to ``size - 1``."""
    roots = np.arange(size)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots
