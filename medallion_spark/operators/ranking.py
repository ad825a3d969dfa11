"""Ranks, top-k and count alignment over aggregated rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_descending(df: DataFrame, column: str, name: str = "rank") -> DataFrame:
    """Competition rank by ``column`` descending: 1 + rows with a larger value, so ties
    share a rank and leave a gap.

    One window orders all of ``df``, so it is for aggregated rows such as one per region.
    """
    return df.withColumn(name, F.rank().over(Window.orderBy(F.col(column).desc_nulls_last())).cast("long"))


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``: each partition keeps its own best k, then
    the partial lists merge (TakeOrderedAndProject), with no full sort."""
    return df.orderBy(*order).limit(k)


def align_counts(left: DataFrame, right: DataFrame, key: str, left_count: str,
                 right_count: str) -> DataFrame:
    """Full outer join of two count tables on ``key``, keeping one-sided keys and
    filling a missing count with 0.  Plain equality: a null key never matches, so each
    side's null-key row stays a row of its own."""
    joined = left.alias("_l").join(right.alias("_r"), F.col(f"_l.{key}") == F.col(f"_r.{key}"), "full")
    return joined.select(
        F.coalesce(F.col(f"_l.{key}"), F.col(f"_r.{key}")).alias(key),
        F.coalesce(F.col(f"_l.{left_count}"), F.lit(0)).cast("long").alias(left_count),
        F.coalesce(F.col(f"_r.{right_count}"), F.lit(0)).cast("long").alias(right_count),
    )
