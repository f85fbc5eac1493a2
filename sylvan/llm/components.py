"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylvan.session import work_dir


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it is linked with, directly or not).

    ``links`` has columns ``a`` and ``b``.  Nodes without a link to another one are left out.
    Each turn points every neighbour of a node at the smallest one around it, first among the
    larger neighbours and then among the smaller; the number of turns grows with the logarithm
    of the graph.
    """
    work_dir(links.sparkSession)
    a, b = F.col("a"), F.col("b")
    edges = links.where("a <> b").select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select(b.alias("a"), a.alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), a).alias("low"))
        large = both.where("b > a").join(least, "a").select(b.alias("a"), F.col("low").alias("b"))
        large = large.where("a <> b").distinct().checkpoint()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(b.alias("a"), F.col("low").alias("b")).union(least.select("a", "low"))
        edges = small.where("a <> b").distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(a.alias("node"), b.alias("root"))
        before = state


def roots(links: np.ndarray) -> np.ndarray:
    """Smallest row connected with each row of a square Boolean matrix, for small graphs."""
    root = np.arange(len(links))
    while len(links):
        low = np.minimum(root, np.where(links, root, len(root)).min(1))
        low = np.minimum(low, low[low])
        if (low == root).all():
            break
        root = low
    return root
