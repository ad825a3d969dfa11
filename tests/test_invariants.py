"""Invariants of the star schema and the loads."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from medallion_spark import contracts as C
from medallion_spark.plans import reports as R
from medallion_spark.plans import warehouse as WH
from medallion_spark.plans.listings import build_gold, clean_listings
from medallion_spark.sources.tables import read_listings


def test_star_joined_back_is_silver(spark, sf001):
    silver = clean_listings(read_listings(spark, sf001))
    g = build_gold(silver)
    report = R.listing_report(g.fact_listing, g.dim_property, g.dim_location, g.dim_listing_attributes)
    cols = [c for c in C.REPORT_COLUMNS if not c.endswith("_dim_id")]
    expected = silver.select(*cols)
    assert report.count() == expected.count()
    assert report.select(*cols).exceptAll(expected).count() == 0
    assert expected.exceptAll(report.select(*cols)).count() == 0


def test_equal_attributes_share_ids(spark, odd_dir):
    silver = clean_listings(read_listings(spark, odd_dir))
    fact = build_gold(silver).fact_listing.select("listing_id", "property_dim_id", "location_dim_id")
    joined = silver.join(fact, "listing_id")
    per_tuple = joined.groupBy(*[F.col(k) for k in C.LOCATION_KEYS]).agg(
        F.countDistinct("location_dim_id").alias("ids"))
    assert per_tuple.where("ids != 1").count() == 0
    per_id = joined.groupBy("property_dim_id").agg(
        F.count_distinct(F.struct(*C.PROPERTY_KEYS)).alias("tuples"))
    assert per_id.where("tuples != 1").count() == 0


def test_second_refresh_changes_only_the_stamp(spark, sf0001):
    wh = WH.Warehouse(spark, os.path.join(tempfile.mkdtemp(prefix="wh-"), "w"))
    listings = read_listings(spark, sf0001)
    WH.silver_load(wh, listings, dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc))
    first = wh.read_silver()
    first_version = wh.silver.current()
    WH.silver_load(wh, listings, dt.datetime(2025, 1, 2, tzinfo=dt.timezone.utc))
    second = wh.read_silver()
    assert wh.silver.current() != first_version
    a, b = first.drop(C.LOAD_STAMP_COLUMN), second.drop(C.LOAD_STAMP_COLUMN)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert [r[0] for r in second.select(C.LOAD_STAMP_COLUMN).distinct().collect()] == [dt.datetime(2025, 1, 2)]


def test_failed_gold_check_keeps_previous_gold(spark, sf0001):
    from medallion_spark.operators.quality import QualityError

    wh = WH.Warehouse(spark, os.path.join(tempfile.mkdtemp(prefix="wh-"), "w"))
    silver = clean_listings(read_listings(spark, sf0001))
    WH.gold_load(wh, silver)
    version = wh.gold.current()
    # Made-up damage for the test: a repeated listing id breaks the fact's key.
    damaged = silver.unionByName(silver.limit(1))
    try:
        WH.gold_load(wh, damaged)
        raised = False
    except QualityError:
        raised = True
    assert raised and wh.gold.current() == version
    assert wh.read_gold().fact_listing.count() == silver.count()


def test_reports_from_gold_equal_reports_from_silver(spark, sf0001):
    silver = clean_listings(read_listings(spark, sf0001))
    g = build_gold(silver)
    rows = R.listing_rows_from_gold(g.fact_listing, g.dim_location, g.dim_property, g.dim_listing_attributes)
    for report in (R.region_ranking, R.price_by_building_type, R.metro_price_by_rooms, R.sale_rent_share):
        a, b = report(rows), report(silver)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, report.__name__
