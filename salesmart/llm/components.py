"""Connected components of a link table too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links(a, b)`` that is linked to a smaller one.

    ``component`` is the smallest id reachable; an id that is missing from the result is
    its own component. Each turn points the larger neighbours of a node, then the smaller
    ones, at its smallest neighbour, until nothing moves: the number of turns grows with the
    logarithm of the longest chain. Links to or from null and to oneself are ignored."""
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges, before = stored(edges, "links"), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if now == before or not now[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(small.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct(), "links")


def reach(found: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For one table of links between the ids ``a`` (rows) and ``b`` (columns): the smallest id
    that each of them reaches, which is enough to join the components of all tables."""
    none = np.iinfo(np.int64).max
    while True:
        new_b = np.minimum(b, np.where(found, a[:, None], none).min(0, initial=none))
        new_a = np.minimum(a, np.where(found, new_b, none).min(1, initial=none))
        if (new_a == a).all() and (new_b == b).all():
            return a, b
        a, b = new_a, new_b
