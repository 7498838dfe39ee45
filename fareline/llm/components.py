"""Connected components of a link table, by alternating large-star and small-star steps.

Each step replaces every node's links by links to the smallest node it knows.
The number of links never grows, and a few rounds are enough, because the
distance to the smallest node shrinks geometrically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.session import materialize


def _star(links: DataFrame) -> DataFrame:
    """For links from ``a`` to ``b``: every ``b`` to the smallest node of ``a``'s neighbourhood.

    The smallest nodes are stored, so that the join shuffles both sides anew and
    adaptive execution can split a node that has very many links.
    """
    smallest = links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return links.join(materialize(smallest, "component-lows"), "a")


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return _star(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    starred = _star(down)
    return starred.select(F.col("b").alias("a"), F.col("low").alias("b")).unionAll(
        starred.select("a", F.col("low").alias("b"))).where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of the links ``a``, ``b``.

    Links have no direction; repeated links and links of a node to itself do no
    harm.  Nodes without a link to another are not returned.
    """
    current = materialize(links.select("a", "b").where("a <> b"), "component-links")
    seen = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
        current = materialize(_small_star(_large_star(current)), "component-links")
