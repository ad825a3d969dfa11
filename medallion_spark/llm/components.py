"""Connected components of a link table, by alternating star contractions.

Each contraction hangs nodes onto smaller neighbours (Kiveris et al., "Connected
Components in MapReduce and Beyond").  Links stay in DataFrames throughout; between
passes they are cut from their lineage with ``checkpoint()`` in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medallion_spark.session import checkpoint_root


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    joined = down.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")
    return joined.unionAll(least.select("a", F.col("least").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """For links between different node numbers ``a`` and ``b``: one row ``(node, root)``
    for every linked node that is not itself the smallest of its component."""
    checkpoint_root(links.sparkSession)
    state, before = links.select("a", "b").distinct().checkpoint(), None
    while True:
        sums = state.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(sums) == before:
            return state.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = tuple(sums)
        state = _small_star(_large_star(state)).checkpoint()
