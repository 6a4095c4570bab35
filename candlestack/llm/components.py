"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlestack.llm import text as T


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every node of ``links`` (``a``, ``b``), as ``node, root``.

    Every round finds the smallest root among a node's neighbours and gives it
    to the node and to the node's own root, so that whole groups join at once;
    then every node takes the root of its root.  The rounds grow with the
    logarithm of the longest chain.  One row a round, whether anything changed,
    reaches the driver.
    """
    both = T.saved(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    roots = T.saved(both.select(F.col("a").alias("node")).distinct().withColumn("root", F.col("node")), "roots")
    while True:
        near = both.join(roots, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("_near"))
        met = roots.join(near, F.col("node") == F.col("a")).where("_near < root")
        smaller = met.select(F.explode(F.array("node", "root")).alias("_n"), "_near").groupBy("_n").agg(F.min("_near").alias("_near"))
        nearer = T.saved(roots.join(smaller, F.col("node") == F.col("_n"), "left").select(
            "node", F.col("root").alias("old"), F.least("root", "_near").alias("root")), "roots")
        jump = nearer.select(F.col("node").alias("_n"), F.col("root").alias("_r"))
        roots = T.saved(nearer.join(jump, F.col("root") == F.col("_n")).select(
            "node", "old", F.col("_r").alias("root")), "roots")
        if roots.where("root != old").isEmpty():
            return roots.select("node", "root")
        roots = roots.select("node", "root")
