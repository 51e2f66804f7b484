"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node in ``links(a, b)``, both long; the
    component is its smallest node.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours, then its smaller ones, to its smallest neighbour.  That takes
    a number of steps logarithmic in the longest path.  Each step's table is
    written to the shared folder, so a lost executor never costs more than one.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = materialize(links, "links")
    before = _state(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _to_smallest(both, F.col("b") > F.col("a"))
        links = materialize(_to_smallest(larger, F.lit(True)), "links")
        after = _state(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _to_smallest(links: DataFrame, passed_on) -> DataFrame:
    """Link each node's neighbours where ``passed_on``, and the node itself, to the smallest of them all."""
    smallest = links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    moved = links.join(smallest, "a").where(passed_on).select(F.col("b").alias("a"), F.col("m").alias("b"))
    own = smallest.select("a", F.col("m").alias("b"))
    return moved.unionByName(own).where("a != b").distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
