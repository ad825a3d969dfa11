"""How each load moved the sale prices of every region.

The listings stand as load 0, and each landed file is one further load.  A listing counts
with its latest version so far.  Loads are not replayed: each change of a listing is noted
once, as a price that its region loses or gains with a load.  The prices after a load are
the sum of all changes up to it, and their median is found in two steps.  Sums per price
range show in which range it lies; only the changes within that range are then looked at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medallion_spark.sources.snapshot import feed_candidates

RANGES = 256
_RANK = ["date_scraped", "_src", "landed_at", "file_id", "line_no"]


def number_loads(files: DataFrame) -> DataFrame:
    """``file_id`` and ``load_no`` (from 1) of each landed file, by landing time.  The manifest
    has one row for each file."""
    return files.select("file_id", F.row_number().over(Window.orderBy("landed_at", "file_id")).alias("load_no"))


def price_changes(versions: DataFrame) -> DataFrame:
    """``region``, ``price_usd``, ``load_no`` and ``change``: by how many sale listings at that
    price a region grew with a load.

    ``versions`` has every version of a listing with its load and what decides between
    versions: a later scrape wins, and among equals the feed, then the later line.
    """
    content = F.struct("region", "price_usd", "listing_type")
    best = versions.groupBy("listing_id", "load_no").agg(F.max(F.struct(F.struct(*_RANK).alias("rank"), content.alias("row"))).alias("best"))
    by_load = Window.partitionBy("listing_id").orderBy("load_no")
    so_far = best.select("listing_id", "load_no", F.max("best").over(by_load).alias("best")).select("listing_id", "load_no", "best.row")
    so_far = so_far.withColumn("old", F.lag("row").over(by_load))
    sides = F.array(F.struct(F.col("row").alias("row"), F.lit(1).alias("change")),
                    F.struct(F.col("old").alias("row"), F.lit(-1).alias("change")))
    changes = so_far.select("load_no", F.inline(sides)).where("row.listing_type = 'Sale' and row.price_usd > 0")
    return (changes.groupBy("row.region", "row.price_usd", "load_no").agg(F.sum("change").alias("change")).where("change != 0"))


def medians_by_load(changes: DataFrame, loads: int, ranges: int = RANGES) -> DataFrame:
    """``load_no``, ``region``, ``listings`` and ``median_price`` after each load from 0 to
    ``loads`` that leaves the region with listings."""
    changes = changes.withColumn("region", F.struct("region"))  # a struct is never null, so null regions join too
    cuts = changes.agg(F.percentile_approx("price_usd", [i / ranges for i in range(1, ranges)], 10 * ranges).alias("cuts"))
    placed = changes.crossJoin(F.broadcast(cuts)).withColumn(
        "range", F.size(F.filter("cuts", lambda cut: cut < F.col("price_usd")))).drop("cuts")
    in_range = Window.partitionBy("region", "range").orderBy("load_no")
    sums = placed.groupBy("region", "range", "load_no").agg(F.sum("change").alias("change")).withColumns({
        "held": F.sum("change").over(in_range), "until": F.coalesce(F.lead("load_no").over(in_range) - 1, F.lit(loads))})
    sums = sums.select("region", "range", "held", F.explode(F.sequence("load_no", "until")).alias("load_no"))
    after_load = Window.partitionBy("region", "load_no")
    ranked = sums.withColumns({"n": F.sum("held").over(after_load), "upto": F.sum("held").over(after_load.orderBy("range"))})
    low, high = F.floor((F.col("n") - 1) / 2), F.floor(F.col("n") / 2)
    wanted = ranked.withColumn("below", F.col("upto") - F.col("held")).where(
        (F.col("held") > 0) & (F.col("below") <= high) & (low < F.col("upto"))).drop("held", "upto")
    history = placed.withColumnRenamed("load_no", "changed")
    prices = (wanted.join(history, ["region", "range"]).where("changed <= load_no")
              .groupBy("region", "load_no", "range", "n", "below", "price_usd").agg(F.sum("change").alias("held")).where("held > 0"))
    within = Window.partitionBy("region", "load_no", "range").orderBy("price_usd")
    upto = prices.withColumn("upto", F.col("below") + F.sum("held").over(within))
    holds = lambda rank: F.max(F.when((F.col("upto") - F.col("held") <= rank) & (rank < F.col("upto")), F.col("price_usd")))
    middle = upto.groupBy("region", "load_no", "n").agg(holds(low).alias("low"), holds(high).alias("high"))
    return middle.select("load_no", "region.region", F.col("n").alias("listings"),
                         ((F.col("low") + F.col("high")) / 2).cast("double").alias("median_price"))


def region_medians_by_load(listings: DataFrame, feed: DataFrame, files: DataFrame) -> DataFrame:
    """Per load and region with sale listings after it: the load's number and file, how many
    sale listings the region has, their exact median price and the median one load earlier."""
    numbered = number_loads(files)
    columns = ["listing_id", "load_no", "region", "price_usd", "listing_type", *_RANK]
    none = F.lit(None)
    first = listings.withColumns({"load_no": F.lit(0), "_src": F.lit(0), "landed_at": none.cast("timestamp"),
                                  "file_id": none.cast("bigint"), "line_no": none.cast("bigint")})
    later = feed_candidates(feed, files).join(numbered, "file_id")
    changes = price_changes(first.select(*columns).unionAll(later.select(*columns)))
    medians = medians_by_load(changes, files.count())
    by_load = Window.partitionBy("region").orderBy("load_no")
    previous = F.when(F.lag("load_no").over(by_load) == F.col("load_no") - 1, F.lag("median_price").over(by_load))
    return medians.withColumn("previous_median", previous).join(numbered, "load_no", "left").select(
        "load_no", "file_id", "region", "listings", "median_price", "previous_median")
