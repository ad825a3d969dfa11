"""Every listing's past states as validity intervals, extended by each new scrape.

A state is a listing's price and type in one scrape of its region.  It holds from the first
scrape of a run of scrapes that all show it until the region's next scrape after the run.
Intervals that have ended never change, so each version adds only those that ended with its
scrapes and rewrites just the open ones.  Versions switch as a unit (see ``sources.store``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from medallion_spark.sources.store import LayerStore, full_refresh

SCRAPE = ["region", "scraped_on"]
STATE = ["price_usd", "listing_type"]
COLUMNS = "region string, listing_id string, valid_from date, valid_to date, price_usd decimal(12,2), listing_type string"


class ListingHistory:
    """The stored history under ``root``.  One writer at a time is assumed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = LayerStore(spark, root, "listing_history")

    def _table(self, name: str, versions: list[str], schema: str) -> DataFrame:
        if not versions:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[self.store.table_path(v, name) for v in versions])

    def read(self) -> DataFrame:
        """All intervals; those that still hold have no ``valid_to``."""
        versions = [version for _, version in self.store.published()]
        return self._table("ended", versions, COLUMNS).unionAll(self._table("open", versions[-1:], COLUMNS))

    def add(self, sightings: DataFrame) -> bool:
        """Adds the scrapes in ``sightings`` that the history lacks; returns whether there
        were any.  A region's scrapes must arrive in the order of their days: one older than
        the last known is an error, one already known is passed over."""
        versions = [version for _, version in self.store.published()]
        known = self._table("scrapes", versions, "region string, scraped_on date")
        last = known.groupBy("region").agg(F.max("scraped_on").alias("last"))
        fresh = sightings.select(*SCRAPE).distinct().join(known, SCRAPE, "left_anti").join(last, "region", "left")
        counts = fresh.agg(F.count(F.lit(1)).alias("new"), F.count_if(F.col("scraped_on") < F.col("last")).alias("late")).first()
        if counts["late"]:
            raise ValueError(f"{counts['late']} scrapes are older than the last one known of their region")
        if not counts["new"]:
            return False
        scrapes = fresh.select(*SCRAPE)
        # The calendar starts with each region's last known scrape, which its open intervals reach.
        in_region = Window.partitionBy("region").orderBy("scraped_on")
        calendar = scrapes.unionAll(last.select("region", F.col("last").alias("scraped_on"))).withColumns({
            "before": F.lag("scraped_on").over(in_region), "after": F.lead("scraped_on").over(in_region)})
        seen = (sightings.join(scrapes, SCRAPE, "left_semi").groupBy(*SCRAPE, "listing_id")
                .agg(F.max_by(F.struct(*STATE), F.struct("seen_at", "sighting_id")).alias("state"))
                .select(*SCRAPE, "listing_id", F.col("scraped_on").alias("valid_from"), "state"))
        still = self._table("open", versions[-1:], COLUMNS).join(last, "region").select(
            "region", F.col("last").alias("scraped_on"), "listing_id", "valid_from", F.struct(*STATE).alias("state"))
        of_listing = Window.partitionBy("region", "listing_id").orderBy("scraped_on")
        goes_on = (F.lag("scraped_on").over(of_listing) == F.col("before")) & F.lag("state").over(of_listing).eqNullSafe(F.col("state"))
        runs = (seen.unionAll(still).join(calendar, SCRAPE)
                .withColumn("begins", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1))
                .withColumn("run", F.sum("begins").over(of_listing)))
        intervals = runs.groupBy("region", "listing_id", "run").agg(
            F.min("valid_from").alias("valid_from"), F.max_by("after", "scraped_on").alias("valid_to"), F.first("state").alias("state"))
        rows = intervals.select("region", "listing_id", "valid_from", "valid_to", "state.*")
        full_refresh(self.store, {"ended": rows.where("valid_to is not null"), "open": rows.where("valid_to is null"), "scrapes": scrapes})
        return True
