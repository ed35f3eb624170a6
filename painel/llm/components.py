"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stage


def _smallest(links: DataFrame) -> DataFrame:
    """For each ``a``, the smallest node among itself and its ``b``."""
    return stage(links.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("n"), F.least("a", "m").alias("m")), "components")


def _unsettled(links: DataFrame) -> int:
    """How many nodes link to two others, or are linked to and link on themselves."""
    ends = links.unionByName(links.select(F.col("b").alias("a"), "b"))
    return ends.groupBy("a").agg((F.min("b") != F.max("b")).alias("open")).where("open").count()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two columns of one orderable type, in any order; null ends,
    loops and repeated links change nothing.  Returns ``node`` and
    ``component`` for the nodes with a link to another node; an empty table
    gives an empty result.

    Each round links every node's larger neighbours to its smallest neighbour,
    then every node's smaller neighbours to the smallest of them, until all
    links point at their component's smallest node.  Links only ever shrink in
    number, and a node with very many links is an ordinary skewed join key.
    """
    links = links.toDF("a", "b").where("a != b")
    links = stage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    while _unsettled(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.where("b > a").join(_smallest(both), F.col("a") == F.col("n")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        # A node that is the smallest around keeps its links; the others' links now point at m.
        large = stage(large.where("a != b").distinct(), "components")
        small = large.join(_smallest(large), F.col("a") == F.col("n"))
        small = small.select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("m").alias("b")), F.struct("a", F.col("m").alias("b")))).alias("l"))
        links = stage(small.select("l.*").where("a != b").distinct(), "components")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
