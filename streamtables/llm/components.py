"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtables.llm import tables


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node of the component of every linked node.

    ``links`` has two columns of one sortable type; direction, repeats and links of a node
    to itself don't matter.  Returns ``node`` and ``root``, with ``root`` smaller than
    ``node``: smallest nodes and nodes without a link to another are left out.

    Each round links all neighbours of a node to the smallest of them, first the larger
    ones, then the smaller ones, until every component is a star.  The number of rounds
    grows with the logarithm of the longest chain.  Links stay in tables of the shared
    folder; nodes with many links are met by joins that Spark can split.
    """
    a, b = links.columns
    stars = tables.store(
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).filter("node <> root").distinct(), "links",
    )
    last = None
    while True:
        both = stars.union(stars.select("root", "node")).toDF("of", "other")
        least = both.groupBy("of").agg(F.least("of", F.min("other")).alias("low"))
        up = both.join(least, "of").filter("other > of").select(F.col("other").alias("node"), F.col("low").alias("root")).distinct()
        up = tables.store(up, "links-up")
        low = up.groupBy(F.col("node").alias("of")).agg(F.min("root").alias("low"))
        down = up.join(low, up["node"] == low["of"]).select(F.explode(F.array(F.struct("node", F.col("low").alias("root")), F.struct(F.col("root").alias("node"), F.col("low").alias("root")))).alias("link")).select("link.*")
        stars = tables.store(down.filter("node <> root").distinct(), "links-down")
        state = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state == last:
            return stars
        last = state
