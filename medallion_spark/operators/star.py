"""Star-schema steps: dimensions with dense surrogate keys, key lookups, satellites."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Dimensions up to this many rows are broadcast to the lookup join; above it the join
# shuffles both sides on the natural key instead.
BROADCAST_ROW_LIMIT = 2_000_000

# Rows of a dimension are spread over at least this many hash buckets for numbering,
# and over as many as the session's shuffle partitions when those are more.
ID_BUCKETS = 64


def _default_buckets(df: DataFrame) -> int:
    try:
        return max(ID_BUCKETS, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    except (TypeError, ValueError):
        return ID_BUCKETS


def dense_ids(df: DataFrame, order: list[str], id_col: str, buckets: int | None = None) -> DataFrame:
    """Number distinct rows 1..n densely without sorting them all in one task.

    Rows are hashed on ``order`` into ``buckets`` buckets and numbered inside their
    bucket in ``order``; each bucket's row count gives its offset (one row per bucket,
    broadcast), and a row's id is its bucket's offset plus its number there.  Every
    step is deterministic, so a recomputed task reproduces the same ids, and no task
    holds more than one bucket.  Ids follow (bucket, ``order``), which is arbitrary but
    stable for the same rows.
    """
    buckets = buckets or _default_buckets(df)
    # Never null, so the join adds no filter to one side only and both sides share a shuffle.
    bucket = F.coalesce(F.pmod(F.xxhash64(*[F.col(c) for c in order]), F.lit(buckets)), F.lit(0)).alias("_bucket")
    rows = df.select("*", bucket)
    within = Window.partitionBy("_bucket").orderBy(*[F.col(c).asc_nulls_last() for c in order])
    numbered = rows.withColumn("_rn", F.row_number().over(within))
    sizes = rows.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_bucket",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    return numbered.join(F.broadcast(offsets), "_bucket").select(
        (F.col("_off") + F.col("_rn")).cast("int").alias(id_col),
        *[F.col(c) for c in df.columns],
    )


def build_dimension(df: DataFrame, keys: list[str], id_col: str) -> DataFrame:
    """Each distinct combination of ``keys`` (null equal to null, text exact) with a
    dense surrogate key 1..n in ``id_col``.  Numbering restarts at 1 on every build."""
    return dense_ids(df.select(*keys).distinct(), keys, id_col)


def lookup_keys(df: DataFrame, dimension: DataFrame, keys: list[str], id_col: str,
                dimension_rows: int | None = None) -> DataFrame:
    """Replace nothing, add ``id_col``: the surrogate key of the dimension row whose
    ``keys`` equal the row's own, null equal to null.

    An inner join, so a row without a dimension row would drop; dimensions built from
    the same rows always match.  The dimension is broadcast when ``dimension_rows`` is
    known to be at most BROADCAST_ROW_LIMIT; otherwise both sides shuffle on the key.
    """
    dim = dimension.select(id_col, *[F.col(k).alias(f"_dim_{k}") for k in keys])
    if dimension_rows is not None and dimension_rows <= BROADCAST_ROW_LIMIT:
        dim = F.broadcast(dim)
    cond = [df[k].eqNullSafe(dim[f"_dim_{k}"]) for k in keys]
    return df.join(dim, cond, "inner").drop(*[f"_dim_{k}" for k in keys])


def build_fact(df: DataFrame, lookups: list[tuple[DataFrame, list[str], str, int | None]],
               columns: list[str]) -> DataFrame:
    """Swap natural keys for surrogate keys and keep ``columns`` in that order.

    ``lookups`` holds ``(dimension, keys, id_col, dimension_rows)`` per dimension.
    """
    out = df
    for dimension, keys, id_col, rows in lookups:
        out = lookup_keys(out, dimension, keys, id_col, rows)
    return out.select(*columns)


def build_satellite(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Split ``key`` and ``columns`` off into a one-to-one satellite, by name."""
    return df.select(key, *columns)


def attach_dimension(fact: DataFrame, dimension: DataFrame, id_col: str,
                     columns: list[str] | None = None) -> DataFrame:
    """Left outer join of the fact to a dimension on its surrogate key; fact rows
    without a dimension row keep nulls.  Spark picks the join strategy from table
    sizes, so a small dimension is broadcast and a large one is shuffled."""
    dim = dimension if columns is None else dimension.select(id_col, *columns)
    return fact.join(dim, id_col, "left")
