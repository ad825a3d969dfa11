"""What changes between scrapes of the same region.

``region_sightings`` has a row for every listing seen in a scrape; a scrape is a region
and the day it was scraped on.  Listings are compared along their own history, keyed by
region and listing id, so a region that holds most rows is spread over all tasks.  The
calendar of scrapes is small: one row per region and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medallion_spark.functions.quantiles import group_key, grouped_quantiles

SCRAPE = ["region", "scraped_on"]
WEEK = ["region", "week_start"]


def week_of(day: Column) -> Column:
    """The Monday on or before the date."""
    return F.date_trunc("week", day).cast("date")


def scrape_prices(sightings: DataFrame) -> DataFrame:
    """One price per listing and scrape: that of the latest sighting."""
    latest = F.max_by("price_usd", F.struct("seen_at", "sighting_id"))
    return sightings.groupBy(*SCRAPE, "listing_id").agg(latest.alias("price_usd"))


def churn_by_week(sightings: DataFrame) -> DataFrame:
    """Per region and week: listings that appeared, changed price or disappeared from one
    scrape of the region to the next, by the week of the later one.

    A week with a comparison has a row even if nothing changed.  A price that is null on
    either side has not changed.  A listing that returns after a gap appears again.
    """
    in_region = Window.partitionBy("region").orderBy("scraped_on")
    calendar = sightings.select(*SCRAPE).distinct().withColumns({
        "before": F.lag("scraped_on").over(in_region), "after": F.lead("scraped_on").over(in_region)})
    of_listing = Window.partitionBy("region", "listing_id").orderBy("scraped_on")
    seen = scrape_prices(sightings).join(calendar, SCRAPE).withColumns({
        "seen_before": F.lag("scraped_on").over(of_listing), "old_price": F.lag("price_usd").over(of_listing),
        "seen_after": F.lead("scraped_on").over(of_listing)})
    stayed = F.col("seen_before").eqNullSafe(F.col("before"))
    arrivals = seen.where("before is not null").select(
        "region", F.col("scraped_on").alias("day"), (~stayed).alias("appeared"),
        (stayed & (F.col("price_usd") != F.col("old_price"))).alias("price_changed"), F.lit(False).alias("disappeared"))
    departures = seen.where("after is not null and not seen_after <=> after").select(
        "region", F.col("after").alias("day"), F.lit(False).alias("appeared"), F.lit(False).alias("price_changed"),
        F.lit(True).alias("disappeared"))
    # Every compared scrape has at least one listing, so each week gets its row from arrivals.
    return arrivals.unionAll(departures).groupBy("region", week_of(F.col("day")).alias("week_start")).agg(
        *[F.count_if(name).alias(name) for name in ("appeared", "price_changed", "disappeared")])


def price_changes_by_week(sightings: DataFrame) -> DataFrame:
    """Per region and week: how many listings were scraped again, how many of them had
    another price than the last time, their share, and the exact median change in percent
    (null where no price moved).  Sightings without a positive price are ignored."""
    of_listing = Window.partitionBy("region", "listing_id").orderBy("scraped_on")
    again = (scrape_prices(sightings.where("price_usd > 0"))
             .withColumn("old_price", F.lag("price_usd").over(of_listing)).where("old_price is not null"))
    price, old = F.col("price_usd").cast("double"), F.col("old_price").cast("double")
    moves = again.select("region", week_of(F.col("scraped_on")).alias("week_start"),
                         F.when(price != old, (price - old) / old * 100).alias("move_pct"))
    counts = moves.groupBy(group_key(WEEK).alias("week")).agg(
        F.count(F.lit(1)).alias("rescraped"), F.count("move_pct").alias("moved"))
    medians = grouped_quantiles(moves, WEEK, "move_pct", {"median_move_pct": 0.5})
    return medians.join(counts, group_key(WEEK) == F.col("week")).select(
        *WEEK, "rescraped", "moved", (F.col("moved") / F.col("rescraped")).alias("moved_share"), "median_move_pct")


def time_on_market(sightings: DataFrame) -> DataFrame:
    """Per region and listing type, how long listings stay online: for every length in days
    at which stays ended, how many did, how many lasted at least that long, and the share of
    listings that stay online longer.

    A stay runs from the first scrape with the listing to the region's next one after the
    last with it; gaps don't end it.  Stays without such a scrape go on: they count as lasting
    until the region's last scrape and drop out of the comparison there, not as ended.
    Listings in a region's first scrape are left out, for nobody knows when they came.
    """
    in_region = Window.partitionBy("region").orderBy("scraped_on")
    all_scrapes = Window.partitionBy("region")
    calendar = sightings.select(*SCRAPE).distinct().withColumns({
        "after": F.lead("scraped_on").over(in_region), "first": F.min("scraped_on").over(all_scrapes),
        "last": F.max("scraped_on").over(all_scrapes)})
    stays = sightings.groupBy("region", "listing_id").agg(
        F.min("scraped_on").alias("begun"), F.max("scraped_on").alias("scraped_on"),
        F.max_by("listing_type", F.struct("seen_at", "sighting_id")).alias("listing_type"))
    lengths = (stays.join(calendar, SCRAPE).where("begun > first")
               .groupBy("region", "listing_type", F.datediff(F.coalesce("after", "last"), "begun").alias("days"))
               .agg(F.count(F.lit(1)).alias("stays"), F.count("after").alias("ended")))
    group = Window.partitionBy("region", "listing_type")
    at_risk = F.sum("stays").over(group.orderBy(F.desc("days")))
    left = F.product(1 - F.col("ended") / F.col("at_risk")).over(group.orderBy("days"))
    return (lengths.withColumn("at_risk", at_risk).withColumn("share_online", left).where("ended > 0")
            .select("region", "listing_type", "days", "at_risk", "ended", "share_online"))


def prices_as_of(lines: DataFrame, sightings: DataFrame) -> DataFrame:
    """Each feed line with the price the site last showed for its listing up to the day the
    line was scraped: ``site_price``, ``site_scraped_on`` and ``ratio``, the line's price
    divided by it; all null if there was none.

    Lines and priced sightings of a listing are put in one order, in which each line looks
    back to the sighting before it.  So a listing's rows meet once, however often it was
    seen, and no region or day gathers in one task.  Lines without an id, a price or a day
    are left out.
    """
    none = F.lit(None)
    asked = lines.dropna(subset=["listing_id", "price_usd", "date_scraped"]).select(
        "listing_id", F.col("date_scraped").alias("day"), F.lit(1).alias("is_line"), none.cast("timestamp").alias("seen_at"),
        none.cast("bigint").alias("sighting_id"), "file_id", "line_no", "price_usd", none.cast("decimal(12,2)").alias("shown"))
    shown = sightings.where("price_usd > 0").select(
        "listing_id", F.col("scraped_on").alias("day"), F.lit(0).alias("is_line"), "seen_at", "sighting_id",
        none.cast("bigint").alias("file_id"), none.cast("bigint").alias("line_no"), none.cast("decimal(12,2)").alias("price_usd"),
        F.col("price_usd").alias("shown"))
    order = Window.partitionBy("listing_id").orderBy("day", "is_line", "seen_at", "sighting_id")
    latest = F.last(F.when(F.col("is_line") == 0, F.struct("shown", "day")), ignorenulls=True)
    rows = asked.unionAll(shown).withColumn("site", latest.over(order.rowsBetween(Window.unboundedPreceding, 0))).where("is_line = 1")
    return rows.select("file_id", "line_no", "listing_id", F.col("day").alias("date_scraped"), "price_usd",
                       F.col("site.shown").alias("site_price"), F.col("site.day").alias("site_scraped_on"),
                       (F.col("price_usd").cast("double") / F.col("site.shown").cast("double")).alias("ratio"))
