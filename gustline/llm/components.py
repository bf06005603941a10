"""Connected components of a graph of any size, by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.llm.shared import stored


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links`` (``a, b``); a component is named by its smallest node.

    Each round links all neighbours of a node to the smallest of them, first the
    larger neighbours, then the rest.  Rounds repeat until every node is linked to
    the smallest of its component alone; their number grows with the logarithm of a
    component's size.  Links without both ends are ignored.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).dropna().distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("b", "a")).where("a <> b")
        smallest = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        # A node without smaller neighbours keeps no link of its own above; those of its neighbours hold it.
        large = large.where("a <> b").distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(smallest, "a").select(F.explode(F.array(F.struct("a", "least"), F.struct(F.col("b").alias("a"), "least"))).alias("x"))
        links_next = stored(small.select("x.a", F.col("x.least").alias("b")).where("a <> b").distinct(), "links")
        seen = links_next.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).head()
        links = links_next
        if seen == state:
            break
        state = seen
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )
