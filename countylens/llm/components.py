"""Connected components of a link graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countylens.session import materialize


def _star(edges: DataFrame, only_smaller: bool) -> DataFrame:
    """Link each node's neighbours (all larger, or it and all smaller) to its smallest one.

    The smallest neighbour is an aggregate that tasks prepare before any
    shuffle, so a node with very many links gathers no list of them.
    """
    both = edges if only_smaller else edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("root"))
    moved = both.join(least, "a")
    if only_smaller:
        moved = moved.select("b", "root").union(least.select("a", "root"))
    else:
        moved = moved.where("b > a").select("b", "root")
    return moved.toDF("a", "b").where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it can reach: columns ``node`` and ``root``.

    ``edges`` has two columns of node ids; direction, repeats, loops and nulls
    don't matter. Nodes without a link to another node are left out. Rounds of
    large and small stars shorten all paths until every node points at its
    root; each round is written to the shared work folder.
    """
    a, b = edges.columns
    # Of a pair with a null, greatest and least are equal, so it falls out with the loops.
    edges = materialize(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                        .where("a > b").distinct(), "links")
    state = None
    while True:
        edges = materialize(_star(_star(edges, False), True), "links")
        new = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = new
