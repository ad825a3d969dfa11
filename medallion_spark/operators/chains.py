"""Chains of matches: everything that links lead to belongs together."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medallion_spark.session import scratch_dir


def chain(links: DataFrame) -> DataFrame:
    """For links between ``a`` and ``b``: one row for each linked ``node`` with ``root``, the
    smallest node it is connected to.

    In every round a node takes the smallest root among its neighbours' and then the root of
    that root, so long chains shrink fast.  Each round is written to the shared folder: a
    lost executor costs one round, and the planner sees the true size of each.  (After
    ``checkpoint()`` it would multiply its size estimates from round to round.)
    """
    spark, folder = links.sparkSession, scratch_dir(links.sparkSession, "chains")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    # One pass gives both directions: as a union, whatever finds the links would run twice.
    both = written(links.select(F.stack(F.lit(2), "a", "b", "b", "a").alias("a", "b")).distinct(), "links")
    state = written(both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("root")), "start")
    for number in count():
        # Both joins take the state as it is, so it is read and shuffled once.
        near = both.join(state, F.col("b") == F.col("node")).groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        hung = state.join(near, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        above = hung.select(F.col("node").alias("root"), F.col("root").alias("next"))
        reached = written(hung.join(above, "root").select("node", F.col("next").alias("root"), (F.col("next") != F.col("old")).alias("moved")),
                          f"round-{number}")
        state = reached.select("node", "root")
        # Files note whether any of their rows moved, so this reads no rows after the last round.
        if not reached.where("moved").take(1):
            return state
