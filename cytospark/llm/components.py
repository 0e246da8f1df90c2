"""Connected components of a graph kept as a table of links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytospark.llm.tables import saved


def _both_ways(links: DataFrame) -> DataFrame:
    return links.union(links.select("b", "a"))


def _to_smallest(links: DataFrame, smaller_only: bool) -> DataFrame:
    """Each node hands its neighbours the smallest node it knows.

    With ``smaller_only`` a node links itself and its smaller neighbours to that node, else it
    links its larger neighbours. Alternating the two turns every component into a star.
    """
    near = _both_ways(links).toDF("node", "other")
    if smaller_only:
        near = near.where("other < node")
        least = near.groupBy("node").agg(F.min("other").alias("least"))
        moved = near.join(least, "node").select(F.col("other").alias("a"), F.col("least").alias("b"))
        moved = moved.union(least.select("node", "least"))
    else:
        least = near.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        moved = near.where("other > node").join(least, "node")
        moved = moved.select(F.col("other").alias("a"), F.col("least").alias("b"))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Every linked node with the smallest node that it reaches: columns ``node, component``.

    ``links`` has two columns of comparable ids; direction, repeats and self-links don't matter,
    and links with a null are ignored. Nodes without a link to another node are left out. Links
    stay in tables of the shared folder; the number of rounds grows with the logarithm of the
    longest chain.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    links = saved(links.where("a <> b").distinct(), "links")
    while True:
        # Done when every node has one link, to a node that has no smaller neighbour itself.
        nodes = links.groupBy("a").agg(F.count("*").alias("n"))
        chained = links.join(nodes.select(F.col("a").alias("b")), "b", "left_semi").limit(1)
        if not nodes.where("n > 1").limit(1).select("a").union(chained.select("a")).take(1):
            break
        links = saved(_to_smallest(_to_smallest(links, False), True), "links")
    roots = links.select("b").distinct().select("b", "b")
    return links.select("a", "b").union(roots).toDF("node", "component")
