"""Exact and approximate quantiles per group that never gather a group in one task.

Spark's exact ``percentile`` merges every distinct value of a group in a single task,
which fails once one group holds a large share of the data.  ``grouped_quantiles``
instead finds each requested rank with a distributed selection:

1. Count rows per ``(group, value)``; the partial aggregate runs before the shuffle.
2. Cut the value axis into ``buckets`` ranges at approximate equi-depth boundaries
   taken from those counts.  A hot group is then spread over all buckets.
3. Total each ``(group, bucket)`` and keep the buckets that hold a wanted rank: at most
   two per group and quantile.
4. Running counts inside those buckets give their distinct values exact rank intervals.
   The values at the wanted ranks are interpolated in decimal arithmetic, so the result
   is the correctly rounded double of the exact interpolated quantile.

Every window sees one ``(group, bucket)`` or one group's bucket totals, so no task
holds more than about one bucket's share of the distinct values.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROUP = "_qgroup"
_VALUE = "_qvalue"
_COUNT = "_qcount"
_BUCKET = "_qbucket"
DEFAULT_BUCKETS = 64
# Upper limit on buckets: each (group, value) row is placed by scanning the boundaries.
MAX_BUCKETS = 256


def group_key(by: list[str]) -> Column:
    """One non-null join and grouping key for ``by``.

    Struct equality treats null fields as equal, so joining on this key matches null
    group values with each other, as grouping does.
    """
    if not by:
        return F.lit(0)
    return F.struct(*[F.col(c) for c in by])


def _value_counts(df: DataFrame, by: list[str], value: str) -> DataFrame:
    return df.groupBy(group_key(by).alias(GROUP), F.col(value).alias(_VALUE)).agg(
        F.count(F.lit(1)).alias(_COUNT)
    )


def _bucketed(counts: DataFrame, buckets: int) -> DataFrame:
    """Add an order-preserving bucket number and a rank weight to each (group, value).

    Null values keep their row with weight 0, so they take no rank.  Not filtering them
    out keeps every use of ``counts`` on the one shuffle of the value counts.
    """
    weighted = counts.withColumn(
        "_qweight", F.when(F.col(_VALUE).isNotNull(), F.col(_COUNT)).otherwise(F.lit(0))
    )
    cuts = [i / buckets for i in range(1, buckets)]
    # One row holding buckets - 1 boundaries: a broadcast of fixed size.  Reading the count
    # column keeps this branch on the same shuffle as the others.
    bounds = counts.agg(
        F.percentile_approx(F.col(_VALUE), cuts, 10 * buckets).alias("_qbounds"),
        F.sum(_COUNT).alias("_qrows"),
    )
    return (
        weighted.crossJoin(F.broadcast(bounds))
        .withColumn(_BUCKET, F.when(F.col("_qrows") > 0, F.coalesce(
            F.size(F.filter("_qbounds", lambda b: b <= F.col(_VALUE))), F.lit(0))).otherwise(0))
        .drop("_qbounds", "_qrows")
    )


def _bucket_totals(rows: DataFrame, summary: dict[str, Column]) -> DataFrame:
    """Per (group, bucket): non-null values ``_qbt``, those of the group's lower buckets
    ``_qoff``, those of the whole group ``_qn``, and the group's ``summary`` aggregates."""
    totals = rows.groupBy(GROUP, _BUCKET).agg(
        F.sum("_qweight").alias("_qbt"), F.sum(_COUNT).alias(_COUNT),
        F.min(_VALUE).alias("_qmin"), F.max(_VALUE).alias("_qmax"))
    group = Window.partitionBy(GROUP)
    lower = group.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(
        GROUP,
        _BUCKET,
        "_qbt",
        F.coalesce(F.sum("_qbt").over(lower), F.lit(0)).alias("_qoff"),
        F.sum("_qbt").over(group).alias("_qn"),
        *[aggregate.over(group).alias(name) for name, aggregate in summary.items()],
    )


def _position(q: float) -> Column:
    """q * (n - 1) as an exact decimal."""
    return F.lit(Decimal(repr(q))) * (F.col("_qn") - F.lit(1))


def _exact(counts: DataFrame, quantiles: dict[str, float], buckets: int,
           summary: dict[str, Column]) -> DataFrame:
    for name, q in quantiles.items():
        if not 0.0 <= q <= 1.0:
            raise ValueError(f"quantile {name}={q} is outside [0, 1]")
    rows = _bucketed(counts, buckets)
    ranks = [end(_position(q)) for q in quantiles.values() for end in (F.floor, F.ceil)]
    within = lambda rank, start, end: (start <= rank) & (rank < end)
    # A group without values keeps its only bucket, and so its row.
    needed = F.col("_qn") == 0
    for rank in ranks:
        needed |= within(rank, F.col("_qoff"), F.col("_qoff") + F.col("_qbt"))
    running = Window.partitionBy(GROUP, _BUCKET).orderBy(_VALUE).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = rows.join(_bucket_totals(rows, summary).where(needed), [GROUP, _BUCKET]).withColumn(
        "_qend", F.col("_qoff") + F.sum("_qweight").over(running))
    start = F.col("_qend") - F.col("_qweight")
    picked = ranked.groupBy(GROUP).agg(
        F.max("_qn").alias("_qn"), *[F.max(name).alias(name) for name in summary],
        *[F.max(F.when(within(rank, start, F.col("_qend")), F.col(_VALUE))).alias(f"_rank{i}")
          for i, rank in enumerate(ranks)])
    out = []
    for i, (name, q) in enumerate(quantiles.items()):
        lower, upper = F.col(f"_rank{2 * i}"), F.col(f"_rank{2 * i + 1}")
        between = _position(q) - F.floor(_position(q))
        out.append((lower + (upper - lower) * between).cast("double").alias(name))
    return picked.select(GROUP, *summary, *out)


def _session_buckets(df: DataFrame) -> int:
    """At least DEFAULT_BUCKETS, and the session's shuffle partitions up to MAX_BUCKETS,
    so a bigger cluster spreads a hot group wider."""
    try:
        parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    except (TypeError, ValueError):
        parts = DEFAULT_BUCKETS
    return min(MAX_BUCKETS, max(DEFAULT_BUCKETS, parts))


def grouped_quantiles(
    df: DataFrame,
    by: list[str],
    value: str,
    quantiles: dict[str, float],
    count: str | None = None,
    minimum: str | None = None,
    maximum: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per group of ``by``.

    Returns one row per group present in ``df`` (null is its own group): the ``by``
    columns, then ``count`` (rows of the group, null values included) and the
    ``minimum`` / ``maximum`` of the value when those names are given, then one double
    per entry of ``quantiles``: with the group's ``n`` non-null values sorted, the value
    at position ``q * (n - 1)`` interpolated linearly between neighbours, or null when
    the group has no non-null value.

    Values are spread over ``buckets`` ranges, by default as many as the session has
    shuffle partitions (64 to 256; see module notes).
    """
    if buckets is None:
        buckets = _session_buckets(df)
    counts = _value_counts(df, by, value)
    summary = {count: F.sum(_COUNT), minimum: F.min("_qmin"), maximum: F.max("_qmax")}
    summary = {name: aggregate for name, aggregate in summary.items() if name}
    result = _exact(counts, quantiles, buckets, summary)
    key_cols = [F.col(f"{GROUP}.{c}").alias(c) for c in by] if by else []
    return result.select(*key_cols, *summary, *quantiles)


def grouped_median(
    df: DataFrame,
    by: list[str],
    value: str,
    name: str = "median",
    count: str | None = None,
    more_than: int | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Exact interpolated median per group, optionally keeping groups with more than
    ``more_than`` rows (rows with a null value count)."""
    count_name = count or ("_qrows" if more_than is not None else None)
    out = grouped_quantiles(df, by, value, {name: 0.5}, count=count_name, buckets=buckets)
    if more_than is not None:
        out = out.where(F.col(count_name) > more_than)
    if count_name and not count:
        out = out.drop(count_name)
    return out


def approx_grouped_quantiles(
    df: DataFrame,
    by: list[str],
    value: str,
    quantiles: dict[str, float],
    count: str | None = None,
    accuracy: int = 1000,
) -> DataFrame:
    """Approximate quantiles per group from mergeable sketches.

    ``percentile_approx`` keeps a bounded-size sketch per group and merges the partial
    sketches, so a hot group never needs its rows in one task.  The rank error is at
    most ``n / accuracy``.
    """
    qs = list(quantiles.values())
    aggs = [F.percentile_approx(F.col(value).cast("double"), qs, accuracy).alias("_aq")]
    if count:
        aggs.insert(0, F.count(F.lit(1)).alias(count))
    out = df.groupBy(*by).agg(*aggs)
    cols = [F.col(c) for c in by] + ([F.col(count)] if count else [])
    cols += [F.col("_aq")[i].alias(name) for i, name in enumerate(quantiles)]
    return out.select(*cols)


def grouped_medians(
    df: DataFrame,
    by: list[str],
    values: dict[str, str],
    count: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Exact medians of several value columns per group: ``values`` maps each output
    name to its value column.  The columns become (measure, value) rows, so one pass over
    ``df`` serves all of them."""
    measures = F.array(*[F.col(value) for value in values.values()])
    rows = df.select(*by, F.posexplode(measures).alias("_measure", "_measured"))
    medians = grouped_quantiles(rows, [*by, "_measure"], "_measured", {"_median": 0.5}, count="_rows", buckets=buckets)
    picked = [F.max(F.when(F.col("_measure") == i, F.col("_median"))).alias(name) for i, name in enumerate(values)]
    counted = [F.max("_rows").alias(count)] if count else []
    return medians.groupBy(*by).agg(*counted, *picked)
