"""Connected components of link tables, by repeated star contraction."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node.

    ``links`` has two columns of one type, the ends of each link, in any
    order; repeated links, links of a node to itself and rows with a null end
    change nothing.  Returns ``node`` and ``component`` (the smallest node of
    its component), one row per node whose component is another node: nodes
    that are alone or the smallest of their component have no row.

    Each pass joins every node's neighbours to the smallest of them, first for
    larger neighbours, then for smaller ones, until each node is linked to its
    component alone.  The number of passes grows with the logarithm of the
    component size.  Minimums are folded before each shuffle and the joins can
    be split, so a node with very many links needs no task of its own.
    """
    first, second = links.columns
    edges = stored(
        links.select(F.greatest(first, second).alias("node"), F.least(first, second).alias("component"))
        .where("node <> component")
        .distinct(),
        "links",
    )
    state = _state(edges)
    while state[0]:
        edges = stored(_small_stars(_large_stars(edges)), "links")
        before, state = state, _state(edges)
        if state == before:
            break
    return edges


def _state(edges: DataFrame) -> tuple:
    """Row count and an order-free checksum, to see when a pass changed nothing."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first())


def _large_stars(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node next to it (itself included)."""
    neighbours = edges.select("node", F.col("component").alias("next")).unionByName(
        edges.select(F.col("component").alias("node"), F.col("node").alias("next"))
    )
    smallest = neighbours.groupBy("node").agg(F.min("next").alias("least"))
    return (
        neighbours.where("next > node")
        .join(smallest, "node")
        .select(F.col("next").alias("node"), F.least("node", "least").alias("component"))
        .distinct()
    )


def _small_stars(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("node").agg(F.min("component").alias("least"))
    moved = (
        edges.join(smallest, "node")
        .where("component <> least")
        .select(F.col("component").alias("node"), F.col("least").alias("component"))
    )
    return moved.unionByName(smallest.withColumnRenamed("least", "component")).distinct()


def join_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets that the links ``left[i]``-``right[i]`` connect.

    ``roots`` gives each index the smallest index of its set
    (``numpy.arange(n)`` at first); the updated array is returned.
    """
    while True:
        a, b = roots[left], roots[right]
        apart = a != b
        if not apart.any():
            return roots
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while True:
            up = roots[roots]
            if np.array_equal(up, roots):
                break
            roots = up
