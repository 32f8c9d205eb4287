"""Connected components of a graph given as a table of links.

Alternates two rewrites of the links until nothing changes: every node passes
its smallest neighbour to its larger neighbours, then to its smaller ones.
The links end as stars around each component's smallest node after about a
logarithmic number of passes.  Each pass is an aggregation and a join, so no
node's neighbours ever meet in one task and nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.sources.tables import stored


def _checksum(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def _larger_neighbours(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    both = links.union(links.select("root", "node")).toDF("node", "near")
    least = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))
    return (
        both.where("near > node").join(least, "node")
        .select(F.col("near").alias("node"), F.col("least").alias("root"))
        .where("node != root").distinct()
    )


def _smaller_neighbours(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("node").agg(F.min("root").alias("least"))
    moved = links.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return moved.union(least).toDF("node", "root").where("node != root").distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """``node, root`` for every linked node that is not its component's smallest.

    ``links`` holds two columns of node ids in any order; links of a node to
    itself and repeated links do no harm.  Nodes without links, and each
    component's smallest node, have no row in the result.
    """
    a, b = (F.col(c) for c in links.columns)
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node != root").distinct()
    links = stored(links, "links")
    before = _checksum(links)
    while before[0]:
        links = stored(_smaller_neighbours(_larger_neighbours(links)), "links")
        now = _checksum(links)
        if now == before:
            break
        before = now
    return links
