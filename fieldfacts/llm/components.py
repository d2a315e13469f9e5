"""Connected components of a graph given by its links, on the cluster alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldfacts.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node with a link to another; ``root`` is the component's smallest node.

    ``links`` has the comparable columns ``a`` and ``b``, in any direction, with repeats or not.
    Each round hangs the neighbours of every node under their smallest one, first the larger
    neighbours and then the smaller, until nothing changes; the number of rounds grows with
    the logarithm of the graph. Rounds are written to the shared folder, which keeps the plan
    short and survives lost executors. A node with very many links is only ever a join key,
    whose rows adaptive execution splits.
    """
    shared_dir(links.sparkSession)  # makes sure that checkpoints have a folder
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node != root").distinct()
    edges, before = edges.checkpoint(), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges
        before = state
        # Larger neighbours go under the smallest neighbour.
        both = edges.union(edges.select("root", "node")).toDF("u", "v")
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()
        # Smaller neighbours go under the smallest of them, and so does the node.
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").where("v != m").select("v", "m")
        edges = smaller.union(least).toDF("node", "root").distinct().checkpoint()
