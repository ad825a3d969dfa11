"""Runnable jobs: each takes a session and the folder holding the input tables and
returns the result as a DataFrame.

The listing jobs read ``listings`` as the bronze layer and clean it into silver rows;
those about gold write its tables below the shared checkpoint folder, so each job stands
alone.  The feed jobs read ``feed_rows`` and ``feed_files``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medallion_spark import contracts as C

from medallion_spark.operators import cleaning
from medallion_spark.operators import quality as Q
from medallion_spark.operators.star import build_satellite
from medallion_spark.plans import checks as K
from medallion_spark.plans import comparables
from medallion_spark.plans import drift
from medallion_spark.plans import gold_merge
from medallion_spark.plans import insights
from medallion_spark.plans import listings as L
from medallion_spark.plans import load_effects
from medallion_spark.plans import price_index
from medallion_spark.plans import pricing
from medallion_spark.plans import reports as R
from medallion_spark.plans import scrapes
from medallion_spark.plans import warehouse as WH
from medallion_spark.plans.locations import spelling_merges, spelling_variants
from medallion_spark.session import scratch_dir
from medallion_spark.sources import feed as FD
from medallion_spark.sources.history import ListingHistory
from medallion_spark.sources.snapshot import feed_candidates
from medallion_spark.sources.tables import read_feed_files, read_feed_rows, read_listings, read_table

# The date the range checks of the quality jobs are evaluated at.
DEFAULT_AS_OF = dt.date(2025, 12, 31)
# The load stamp the stamping job applies.
DEFAULT_LOADED_AT = dt.datetime(2025, 12, 31, 23, 0, 0, tzinfo=dt.timezone.utc)


def silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.clean_listings(read_listings(spark, data_dir))


def gold(spark: SparkSession, data_dir: str) -> L.Gold:
    """The four gold tables, written once and read back."""
    wh = WH.Warehouse(spark, scratch_dir(spark, "warehouse"))
    return WH.stage_gold(wh, silver_rows(spark, data_dir), wh.gold.new_version())


def star(spark: SparkSession, data_dir: str) -> L.Gold:
    """Gold with written dimensions and a lazy fact, for jobs that read the fact once."""
    wh = WH.Warehouse(spark, scratch_dir(spark, "warehouse"))
    return WH.stage_dimensions(wh, silver_rows(spark, data_dir), wh.gold.new_version())


# --- silver steps ---------------------------------------------------------------

def keep_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.keep_positive(read_listings(spark, data_dir), "price_usd")


def recode_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.recode_layout(read_listings(spark, data_dir).select("listing_id", "layout"))


def stamp_load_time(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = read_listings(spark, data_dir).select("listing_id")
    return cleaning.stamp_load_time(rows, "dwh_created_date", DEFAULT_LOADED_AT)


# --- gold tables ----------------------------------------------------------------

def dim_property(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.build_dim_property(silver_rows(spark, data_dir))


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.build_dim_location(silver_rows(spark, data_dir))


def fact_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return star(spark, data_dir).fact_listing


def dim_listing_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_satellite(silver_rows(spark, data_dir), "listing_id", C.SATELLITE_FLAGS)


def attach_location(spark: SparkSession, data_dir: str) -> DataFrame:
    g = star(spark, data_dir)
    return R.attach_location_report(g.fact_listing, g.dim_location)


def listing_report(spark: SparkSession, data_dir: str, view_name: str = "vw_listing_report") -> DataFrame:
    """The flat listing report over the written gold tables, as a temporary view ``view_name``."""
    g = gold(spark, data_dir)
    report = R.listing_report(g.fact_listing, g.dim_property, g.dim_location, g.dim_listing_attributes)
    report.createOrReplaceTempView(view_name)
    return spark.table(view_name)


# --- reports --------------------------------------------------------------------
# Reports read silver rows directly: they carry the same region, district, property
# attributes and flags as the gold star joined back together, from one pruned scan.

def region_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.region_ranking(silver_rows(spark, data_dir))


def most_expensive_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.most_expensive_districts(silver_rows(spark, data_dir))


def cheapest_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.cheapest_districts(silver_rows(spark, data_dir))


def district_unit_price_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.district_unit_price_medians(silver_rows(spark, data_dir))


def region_price_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.region_price_category(silver_rows(spark, data_dir))


def align_sale_rent_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.sale_rent_counts(silver_rows(spark, data_dir))


def sale_rent_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.sale_rent_share(silver_rows(spark, data_dir))


def price_step_by_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.price_step_by_rooms(silver_rows(spark, data_dir))


def price_by_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.price_by_floor(silver_rows(spark, data_dir))


def price_by_building_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.price_by_building_type(silver_rows(spark, data_dir))


def metro_price_by_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.metro_price_by_rooms(silver_rows(spark, data_dir))


def common_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.common_sizes(silver_rows(spark, data_dir))


def price_distribution_by_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.price_distribution_by_seller(silver_rows(spark, data_dir))


def district_unit_price_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.district_unit_price_by_region(silver_rows(spark, data_dir))


def region_type_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.region_type_medians(silver_rows(spark, data_dir))


def approx_region_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_region_median(silver_rows(spark, data_dir))


def approx_district_unit_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_district_unit_price_quantiles(silver_rows(spark, data_dir))


# --- raw feed -------------------------------------------------------------------

def feed_conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.conform_types(read_feed_rows(spark, data_dir))


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the failing fields to a table of their own and read it."""
    path = f"{scratch_dir(spark, 'quarantine')}/fields"
    FD.quarantine(read_feed_rows(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def feed_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.file_validation(read_feed_files(spark, data_dir), read_feed_rows(spark, data_dir))


def feed_file_load_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.file_load_status(read_feed_files(spark, data_dir), read_feed_rows(spark, data_dir))


def feed_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.repeated_lines(read_feed_rows(spark, data_dir))


def feed_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.late_rows(read_feed_files(spark, data_dir), read_feed_rows(spark, data_dir))


def rescrape_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.rescrape_price_changes(read_feed_rows(spark, data_dir), read_feed_files(spark, data_dir))


def approx_distinct_listings_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.approx_distinct_listings_by_region(read_feed_rows(spark, data_dir))


# --- quality checks -------------------------------------------------------------

def check_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_duplicates(read_feed_rows(spark, data_dir), "listing_id")


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_not_null(read_feed_rows(spark, data_dir), ["listing_id", "price_usd"])


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.per_file_primary_key(FD.id_profile(read_feed_rows(spark, data_dir)))


def check_positive_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_positive(read_listings(spark, data_dir), "price_usd")


def bronze_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_not_empty(read_listings(spark, data_dir))


def silver_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.combine(K.silver_checks(silver_rows(spark, data_dir), DEFAULT_AS_OF))


def check_non_negative_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_non_negative(silver_rows(spark, data_dir), "rooms")


def check_build_year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_year_range(silver_rows(spark, data_dir), "build_year", 1900, DEFAULT_AS_OF)


def check_natural_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.combine(K.natural_key_checks(star(spark, data_dir)))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.combine(K.foreign_key_checks(gold(spark, data_dir)))


def gold_row_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_row_counts(silver_rows(spark, data_dir), star(spark, data_dir).fact_listing)


def gold_dimension_ratio_check(spark: SparkSession, data_dir: str) -> DataFrame:
    g = star(spark, data_dir)
    return Q.check_dimension_ratio(g.dim_property, g.fact_listing)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every check of every layer in one report (reported, not enforced here).

    The gold tables are staged once in a new warehouse folder and checked as written,
    as a load checks them before publishing."""
    bronze = read_listings(spark, data_dir)
    feed = read_feed_rows(spark, data_dir)
    silver = L.clean_listings(bronze)
    wh = WH.Warehouse(spark, scratch_dir(spark, "warehouse"))
    staged = WH.stage_gold(wh, silver, wh.gold.new_version())
    return Q.quality_report({
        "bronze": K.bronze_checks(bronze),
        "feed": K.feed_checks(feed),
        "silver": K.silver_checks(silver, DEFAULT_AS_OF),
        "gold": K.gold_checks(silver, staged),
    })


# --- loads ----------------------------------------------------------------------
# Each load job writes into a new warehouse folder below the shared checkpoint folder
# and returns what readers see there afterwards.

def bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = WH.Warehouse(spark, scratch_dir(spark, "warehouse"))
    replaced = WH.bronze_load(wh, read_feed_files(spark, data_dir), read_feed_rows(spark, data_dir))
    if not replaced and wh.bronze.current() is None:
        return spark.createDataFrame([], C.LISTING_SCHEMA)
    return wh.read_bronze()


def bronze_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Any ``n`` rows of bronze: the limit is the feature of this preview."""
    return read_listings(spark, data_dir).select(*C.LISTING_COLUMNS).limit(n)


def silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = WH.Warehouse(spark, scratch_dir(spark, "warehouse"))
    WH.silver_load(wh, read_listings(spark, data_dir))
    return wh.read_silver()


def gold_load(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = WH.Warehouse(spark, scratch_dir(spark, "warehouse"))
    WH.gold_load(wh, silver_rows(spark, data_dir))
    g = wh.read_gold()
    rows = [(name, df.count()) for name, df in g.tables().items()]
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def market_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish gold and the listing view over it, then the six standing reports as one set."""
    wh = WH.Warehouse(spark, scratch_dir(spark, "warehouse"))
    WH.gold_load(wh, silver_rows(spark, data_dir))
    insights.publish_listing_view(wh)
    insights.publish_insights(wh)
    return insights.read_insights(wh)


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    result = WH.warehouse_refresh(spark, data_dir, scratch_dir(spark, "warehouse"), as_of=DEFAULT_AS_OF)
    return spark.createDataFrame([(r["table_name"], r["rows"], r["status"]) for r in result],
                                 "table_name string, rows bigint, status string")


def sale_segment_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact segmented by listing type, read it back, count each segment."""
    path = scratch_dir(spark, "fact_segmented")
    WH.write_segmented(star(spark, data_dir).fact_listing, path, "listing_type")
    back = WH.read_segmented(spark, path, C.FACT_SCHEMA, C.FACT_COLUMNS)
    return back.groupBy("listing_type").agg(F.count(F.lit(1)).alias("rows"))


def gold_snapshot_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the four gold tables as two readers see them: one opened gold before a
    refresh and reads on during and after it, the other opens gold afterwards.

    The first load holds the sale listings and the refresh all listings, so a table taken
    from the other load would show in the counts."""
    wh = WH.Warehouse(spark, scratch_dir(spark, "warehouse"))
    silver, readers = silver_rows(spark, data_dir), {}
    for load in (L.sale_rows(silver), silver):
        WH.gold_load(wh, load)
        version = wh.gold.current()
        readers[version] = wh.read_gold(version)
    rows = [(name, version, df.count()) for version, gold in readers.items() for name, df in gold.tables().items()]
    return spark.createDataFrame(rows, "table_name string, version string, rows bigint")


def feed_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write listings as the snapshot, merge the feed into it, return the snapshot."""
    from medallion_spark.sources import snapshot as S

    path = scratch_dir(spark, "listing_snapshot")
    S.write_snapshot(read_listings(spark, data_dir), path)
    return S.merge_latest(spark, path, read_feed_rows(spark, data_dir), read_feed_files(spark, data_dir))


def location_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return spelling_variants(read_listings(spark, data_dir))


# --- prices and scrapes -----------------------------------------------------------

def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.price_outliers(keep_positive(spark, data_dir))


def price_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.price_drivers(keep_positive(spark, data_dir))


def listing_churn_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return scrapes.churn_by_week(read_table(spark, data_dir, "region_sightings"))


def region_price_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return scrapes.price_changes_by_week(read_table(spark, data_dir, "region_sightings"))


def time_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    return scrapes.time_on_market(read_table(spark, data_dir, "region_sightings"))


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the history of all scrapes but each region's last, extend it by these, read it."""
    sightings = read_table(spark, data_dir, "region_sightings")
    history = ListingHistory(spark, scratch_dir(spark, "history"))
    last = sightings.groupBy("region").agg(F.max("scraped_on").alias("scraped_on"))
    history.add(sightings.join(last, ["region", "scraped_on"], "left_anti"))
    history.add(sightings)
    return history.read()


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold from the listings, merge every landed file into it in turn, and read it."""
    merged = gold_merge.MergedGold(spark, scratch_dir(spark, "gold-merge"))
    files, feed = read_feed_files(spark, data_dir), read_feed_rows(spark, data_dir)
    merged.merge(gold_merge.as_first_load(read_listings(spark, data_dir)))
    # All lines are typed in one pass and kept by file, so a merge reads only its own.
    lines, typed = feed_candidates(feed, files), scratch_dir(spark, "gold-merge-lines")
    lines.hint("rebalance", F.col("file_id")).write.partitionBy("file_id").parquet(typed)
    landed = spark.read.schema(lines.schema).parquet(typed)
    for file in files.orderBy("landed_at", "file_id").select("file_id").collect():
        merged.merge(landed.where(F.col("file_id") == file["file_id"]))
    return gold_merge.listings_with_keys(merged.read())


def region_medians_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_effects.region_medians_by_load(
        read_listings(spark, data_dir), read_feed_rows(spark, data_dir), read_feed_files(spark, data_dir))


def feed_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = FD.clean_lines(read_feed_rows(spark, data_dir), read_feed_files(spark, data_dir))
    return scrapes.prices_as_of(lines, read_table(spark, data_dir, "region_sightings"))


def feed_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.feed_drift(read_feed_rows(spark, data_dir), read_feed_files(spark, data_dir))


def asking_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_index.asking_price_index(read_table(spark, data_dir, "region_sightings"))


def comparable_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparables.comparable_listings(read_listings(spark, data_dir))


def district_spelling_merge_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return spelling_merges(keep_positive(spark, data_dir))
