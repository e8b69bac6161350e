"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointshape.session import run_dir, stage


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node leads to: ``node`` and ``root``.

    ``links`` has ``node`` and ``other``, both whole numbers.  In turn, the larger and the smaller
    neighbours of every node are linked to its smallest one, until every node is linked to the
    smallest of its component only.  Nodes without a link to another one are left out.  Every step
    is written to the shared folder, so that a lost executor costs no more than its own part.
    """
    out = run_dir(links.sparkSession, "components")
    pairs = links.where("node != other").select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
    pairs = stage(pairs.distinct(), f"{out}/0")
    step, before = 0, None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            return pairs.select("node", F.col("other").alias("root"))
        before, step = state, step + 1
        both = pairs.union(pairs.select("other", "node"))
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        larger = both.where("other > node").join(least, "node")
        larger = larger.select(F.col("other").alias("node"), F.least("node", "least").alias("other"))
        larger = larger.union(least.where("least < node").select("node", F.col("least").alias("other"))).distinct()
        least = larger.groupBy("node").agg(F.min("other").alias("least"))
        smaller = larger.join(least, "node").where("other != least").select(F.col("other").alias("node"), F.col("least").alias("other"))
        pairs = stage(smaller.union(least.select("node", F.col("least").alias("other"))).distinct(), f"{out}/{step}")
