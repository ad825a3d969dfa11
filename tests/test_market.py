import datetime as dt
import os
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import listing_rows
from medallion_spark.plans import jobs
from medallion_spark.plans.pricing import price_drivers, price_outliers
from medallion_spark.plans.scrapes import churn_by_week, price_changes_by_week, prices_as_of
from medallion_spark.sources.history import ListingHistory
from medallion_spark.sources.tables import read_listings, read_table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_price_drivers_match_a_fit_over_all_rows(spark, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    found = {r.term: r for r in jobs.price_drivers(spark, data_dir).collect()}
    rows = read_listings(spark, data_dir).toPandas()
    rows = rows[(rows.price_usd > 0) & (rows.listing_type == "Sale") & (rows.total_area_m2 > 0)]
    rows = rows.dropna(subset=["floor", "building_type", "region", "near_metro_mentioned"])
    columns = {"intercept": np.ones(len(rows)), "ln_area": np.log(rows.total_area_m2.astype(float)),
               "floor": rows.floor.astype(float), "metro": rows.near_metro_mentioned.astype(float)}
    for name in ("building_type", "region"):
        columns |= {f"{name}={v}": (rows[name] == v).astype(float) for v in sorted(rows[name].unique())[1:]}
    design = np.column_stack(list(columns.values()))
    want = np.linalg.lstsq(design, np.log(rows.price_usd.astype(float)), rcond=None)[0]
    assert found.keys() == columns.keys()
    if np.linalg.matrix_rank(design) == design.shape[1]:
        assert np.allclose([found[t].coefficient for t in columns], want, rtol=1e-6, atol=1e-8)
    assert found["ln_area"].impact_pct is None and found["metro"].impact_pct is not None


def test_price_drivers_of_no_rows(spark):
    assert price_drivers(listing_rows(spark, [{"listing_type": "Rent"}])).count() == 0


def test_outliers_need_a_price_strictly_beyond_the_factor(spark):
    prices = [33.33] * 5 + [99.99, 100.00, 11.11, 11.10, None]
    rows = listing_rows(spark, [{"price_per_sqr": p} for p in prices])
    assert {r.listing_id for r in price_outliers(rows, more_than=9).collect()} == {"id6", "id8"}
    assert price_outliers(rows, more_than=10).count() == 0


def _sightings(spark, rows):
    stamp = dt.datetime(2025, 1, 1)
    return spark.createDataFrame(
        [(i, "r", dt.date(2025, 1, day), stamp, listing, None if p is None else Decimal(p))
         for i, (day, listing, p) in enumerate(rows)],
        "sighting_id long, region string, scraped_on date, seen_at timestamp, listing_id string, price_usd decimal(12,2)")


def test_changes_between_scrapes(spark):
    # Scrapes on Monday 6, Tuesday 7 and Monday 13 January; "a" misses the second.
    rows = _sightings(spark, [(6, "a", 100), (6, "b", 100), (7, "b", 90), (7, "b", 110), (13, "a", 150), (13, "b", None)])
    assert {tuple(r)[1:] for r in churn_by_week(rows.unionAll(rows)).collect()} == {
        (dt.date(2025, 1, 6), 0, 1, 1), (dt.date(2025, 1, 13), 1, 0, 0)}
    moves = {r.week_start.day: tuple(r)[2:] for r in price_changes_by_week(rows).collect()}
    assert moves == {6: (1, 1, 1.0, 10.0), 13: (1, 1, 1.0, 50.0)}


def test_prices_as_of_the_day_a_line_was_scraped(spark, sf0001):
    sightings = read_table(spark, sf0001, "region_sightings")
    seen = sightings.where("price_usd > 0").collect()
    some = sorted({s.listing_id for s in seen})[:40]
    asked = [(n, 1, listing, dt.date(2025, 7, 1) + dt.timedelta(days=11 * k), Decimal(1000))
             for n, listing in enumerate([*some, "unknown"]) for k in range(16)]
    asked += [(99, 1, None, dt.date(2025, 8, 1), Decimal(1)), (99, 2, some[0], None, Decimal(1)), (99, 3, some[0], dt.date(2025, 8, 1), None)]
    lines = spark.createDataFrame(asked, "file_id long, line_no long, listing_id string, date_scraped date, price_usd decimal(12,2)")
    got = {(r.listing_id, r.date_scraped): (r.site_price, r.site_scraped_on) for r in prices_as_of(lines, sightings.unionAll(sightings)).collect()}
    want = {}
    for _, _, listing, day, price in asked[:-3]:
        before = [s for s in seen if s.listing_id == listing and s.scraped_on <= day]
        last = max(before, key=lambda s: (s.scraped_on, s.seen_at, s.sighting_id), default=None)
        want[listing, day] = (last and last.price_usd, last and last.scraped_on)
    assert got == want and any(price for price, _ in got.values())


def test_history_grows_scrape_by_scrape(spark, tmp_path):
    seen = [(1, "a", 100), (1, "b", 50), (2, "a", 100), (2, "c", 7), (3, "a", 100), (3, "b", 50), (5, "a", 90), (5, "c", None)]
    rows = _sightings(spark, seen).selectExpr("*", "'Sale' as listing_type")
    history = ListingHistory(spark, str(tmp_path))
    assert history.read().count() == 0
    for day in (1, 2, 3, 5):
        assert history.add(rows.where(f"day(scraped_on) = {day}"))
        assert not history.add(rows.where(f"day(scraped_on) <= {day}"))
    got = sorted((r.listing_id, r.valid_from.day, r.valid_to and r.valid_to.day, r.price_usd and int(r.price_usd)) for r in history.read().collect())
    assert got == [("a", 1, 5, 100), ("a", 5, None, 90), ("b", 1, 2, 50), ("b", 3, 5, 50), ("c", 2, 3, 7), ("c", 5, None, None)]
    with pytest.raises(ValueError):
        history.add(rows.withColumn("scraped_on", F.lit(dt.date(2025, 1, 4))))


def test_preview_shows_ten_rows_of_bronze(spark, sf0001):
    shown, bronze = jobs.bronze_preview(spark, sf0001), read_listings(spark, sf0001)
    assert shown.columns == bronze.columns and shown.count() == 10
    assert shown.exceptAll(bronze).count() == 0
