"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.session import reliable_checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b) that isn't the smallest of its component.

    Nodes are numbers or texts.  Alternates two rewritings until nothing changes:
    each node links its larger neighbours, then its smaller ones, to the smallest
    node it sees.  Both keep components whole and never make more links than there
    were, so a hub's links are handled as rows of a join, not gathered in one
    place.  Every step is cut off by a checkpoint in the shared folder.  Loops,
    repeated links and links with a null end are allowed and add nothing.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = reliable_checkpoint(links)
    before = None
    while True:
        # Larger neighbours of a node go to the smallest of itself and its neighbours.
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        links = links.select(F.col("b").alias("a"), F.col("a").alias("far")).join(least, "a").select(
            F.col("far").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        # Smaller neighbours of a node, and the node, go to the smallest of them.
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        links = links.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        links = reliable_checkpoint(links.select("e.a", "e.b").where("a <> b").distinct())
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
