"""Connected components of a link table, by alternating large-star and small-star steps.

Links never leave the cluster: every step is a grouped minimum and a join, and its
result is saved to the shared checkpoint folder.  The number of steps grows with the
logarithm of the component size, not with the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.common import saved


def _to_smallest(links: DataFrame) -> DataFrame:
    """Rows (node, other, low): each link seen from ``node``, with the node's smallest neighbour.

    The minimum is combined inside each map task, and the join back to the links is
    one whose hot keys adaptive execution can split.
    """
    low = links.groupBy("node").agg(F.min("other").alias("low"))
    return links.join(low, "node")


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    return (
        _to_smallest(both)
        .where("other > node")
        .select(F.col("other").alias("node"), F.least("node", "low").alias("other"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    seen = _to_smallest(links)
    return (
        seen.where("other <> low").select(F.col("other").alias("node"), F.col("low").alias("other"))
        .union(seen.select("node", F.col("low").alias("other")))
        .distinct()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node of the component of every linked node.

    ``links`` has two columns of one orderable type; rows that link a node to itself
    or hold a null are ignored.  Returns (node, component) for the nodes that have a
    link, the component's smallest node included.  Without links it is empty.
    """
    a, b = links.columns
    links = saved(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
        .distinct()
    )
    state = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            break
        state = now
        links = saved(_small_star(_large_star(links)))
    roots = links.select(F.col("other").alias("node")).distinct()
    return links.select("node", F.col("other").alias("component")).union(
        roots.select("node", F.col("node").alias("component")))
