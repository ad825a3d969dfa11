"""How far the values of each landed feed file are from those of the file before it.

A scraper that starts to misread a field still delivers valid rows; what changes is how
the column's values are distributed.  Values are counted per file and column once, and
each count serves both comparisons that its file takes part in.  Only different values,
not lines, are ordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medallion_spark import contracts as C
from medallion_spark.sources.feed import LINE_KEY, conform_types, header_ok

#: Columns that differ from line to line or from day to day by their nature.
UNCOMPARED = ["listing_id", "url", "description", "published_date", "date_scraped"]


def value_counts(lines: DataFrame) -> DataFrame:
    """Per file and compared column, how many lines ``n`` have each value: in ``number`` for
    numeric columns and in ``text`` for others, both null for null."""
    values = []
    for field in C.LISTING_SCHEMA:
        if field.name not in UNCOMPARED:
            numeric = field.dataType.typeName() in ("integer", "decimal")
            values.append(F.struct(
                F.lit(field.name).alias("column_name"), F.lit(numeric).alias("numeric"),
                (F.col(field.name) if numeric else F.lit(None)).cast("double").alias("number"),
                (F.lit(None) if numeric else F.col(field.name)).cast("string").alias("text")))
    return (lines.select("file_id", F.inline(F.array(*values)))
            .groupBy("file_id", "column_name", "numeric", "number", "text").agg(F.count(F.lit(1)).alias("n")))


def feed_drift(feed: DataFrame, files: DataFrame) -> DataFrame:
    """One row per file and column: the share of nulls in the file and in the one landed
    before it, and the ``distance`` between their other values, from 0 to 1.

    Numbers are compared by the greatest gap between the shares of values up to any number
    (Kolmogorov-Smirnov), other values by half the sum of the differences between their shares
    (total variation).  The distance is null if either file has only nulls.  Files with a wrong
    header or without lines are passed over, and a field that fails conversion counts as null.
    """
    landed = files.where(header_ok()).join(feed.select("file_id").distinct(), "file_id", "left_semi")
    # The manifest has one row per file, so ordering it is cheap.
    pairs = landed.select("file_id", F.lag("file_id").over(Window.orderBy("landed_at", "file_id")).alias("previous_file_id"))
    side = lambda column, now: F.struct(F.col(column).alias("file_id"), F.lit(now).alias("now"))
    sides = pairs.dropna().select(F.col("file_id").alias("compared"), "previous_file_id",
                                  F.inline(F.array(side("file_id", 1), side("previous_file_id", 0))))
    lines = conform_types(feed.join(landed, "file_id", "left_semi")).dropDuplicates(LINE_KEY)
    column = ["compared", "previous_file_id", "column_name", "numeric"]
    counts = value_counts(lines).join(sides, "file_id").groupBy(*column, "number", "text").agg(
        F.sum(F.col("n") * F.col("now")).alias("now"), F.sum(F.col("n") * (1 - F.col("now"))).alias("before"))
    known = F.coalesce(F.col("number").isNotNull() | F.col("text").isNotNull(), F.lit(False))
    whole = Window.partitionBy(*column)
    upto = whole.orderBy("number", "text").rowsBetween(Window.unboundedPreceding, 0)
    held = lambda side: F.when(known, F.col(side)).otherwise(0)
    share = lambda side, found: F.try_divide(found, F.sum(held(side)).over(whole))
    gap = lambda found: F.abs(share("now", found("now")) - share("before", found("before")))
    gaps = counts.withColumns({"known": known, "gap": gap(held), "gap_upto": gap(lambda side: F.sum(held(side)).over(upto))})
    nulls = lambda side: F.sum(F.when(~F.col("known"), F.col(side)).otherwise(0)) / F.sum(side)
    return gaps.groupBy(*column).agg(
        nulls("now").alias("null_share"), nulls("before").alias("previous_null_share"),
        F.when(F.col("numeric"), F.max("gap_upto")).otherwise(F.sum("gap") / 2).alias("distance"),
    ).select(F.col("compared").alias("file_id"), "previous_file_id", "column_name", "null_share", "previous_null_share", "distance")
