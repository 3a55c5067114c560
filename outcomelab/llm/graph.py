"""Connected components over a table of links, and their in-memory counterpart for one block."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outcomelab.session import materialize


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the nodes of the links (a[i], b[i]): each node and the smallest node that it is connected with."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    left, right = ends[:len(a)], ends[len(a):]
    least = np.arange(len(nodes))
    while True:
        before = least.copy()
        low = np.minimum(least[left], least[right])
        np.minimum.at(least, left, low)
        np.minimum.at(least, right, low)
        np.minimum.at(least, before, least)
        least = least[least]
        if (least == before).all():
            break
    own = nodes[least] != nodes
    return nodes[own], nodes[least][own]


def _size(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first())


def _least(links: DataFrame) -> DataFrame:
    """The smallest neighbour of each node; written, so that a join can split the rows of a hub."""
    return materialize(links.groupBy("node").agg(F.min("near").alias("least")), "nearest")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for links between ``a`` and ``b``.

    Nodes that are smallest in their component, and those without links, have no row.
    Alternates two steps until nothing changes: every node's larger neighbours, then
    its smaller ones, are linked with its smallest neighbour.  Each component ends as
    a star, after a number of rounds that grows with the logarithm of its size.
    """
    stars = materialize(links.where("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")).distinct(), "links")
    size = _size(stars)
    while True:
        both = stars.unionByName(stars.select(F.col("near").alias("node"), F.col("node").alias("near")))
        larger = both.join(_least(both), "node").where("near > node").select(
            F.col("near").alias("node"), F.least("node", "least").alias("near"))
        larger = materialize(larger.distinct(), "links")
        least = _least(larger)
        smaller = larger.join(least, "node").where("near != least").select(
            F.col("near").alias("node"), F.col("least").alias("near"))
        stars = materialize(smaller.unionByName(least.select("node", F.col("least").alias("near"))).distinct(), "links")
        before, size = size, _size(stars)
        if size == before:
            return stars.select("node", F.col("near").alias("component"))
