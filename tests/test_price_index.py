import datetime as dt
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from medallion_spark.plans import jobs
from medallion_spark.plans.price_index import asking_price_index
from medallion_spark.sources.tables import read_table


def fitted_index(rows):
    """Listing and week terms fitted at once by dense least squares, per region."""
    latest = {}
    for r in rows:
        if r.listing_type == "Sale" and r.price_usd and r.price_usd > 0:
            week = r.scraped_on - dt.timedelta(days=r.scraped_on.weekday())
            key, rank = (r.region, r.listing_id, week), (r.scraped_on, r.seen_at, r.sighting_id)
            latest[key] = max(latest.get(key, (rank, 0)), (rank, float(r.price_usd)))
    by_region = defaultdict(list)
    for (region, listing, week), (_, price) in latest.items():
        by_region[region].append((listing, week, np.log(price)))
    want = {}
    for region, prices in by_region.items():
        weeks, listings = sorted({w for _, w, _ in prices}), sorted({i for i, _, _ in prices})
        linked, grown = {weeks[0]}, True
        while grown:
            near = {i for i, w, _ in prices if w in linked}
            more = {w for i, w, _ in prices if i in near}
            linked, grown = linked | more, not more <= linked
        design = np.zeros((len(prices), len(weeks) + len(listings)))
        for row, (listing, week, _) in enumerate(prices):
            design[row, weeks.index(week)] = design[row, len(weeks) + listings.index(listing)] = 1
        terms = np.linalg.lstsq(design, np.array([p for *_, p in prices]), rcond=None)[0]
        for n, week in enumerate(weeks):
            index = 100 * np.exp(terms[n] - terms[0]) if week in linked else None
            want[region, week] = (sum(w == week for _, w, _ in prices), index)
    return want


def check(found, want):
    got = {(r.region, r.week_start): (r.listings, r.price_index) for r in found.collect()}
    assert got.keys() == want.keys()
    for key, (listings, index) in want.items():
        assert got[key][0] == listings
        assert got[key][1] == (None if index is None else pytest.approx(index, rel=1e-7)), key


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_index_matches_a_fit_of_all_terms(spark, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    check(jobs.asking_price_index(spark, data_dir), fitted_index(read_table(spark, data_dir, "region_sightings").collect()))


def test_weeks_without_a_link_to_the_first_have_no_index(spark):
    day = lambda week: dt.date(2025, 1, 6) + dt.timedelta(weeks=week)
    seen = [(0, "a", 100), (1, "a", 110), (1, "b", 50), (3, "b", 60), (2, "c", 7), (4, "c", 8), (5, "d", 9)]
    rows = spark.createDataFrame(
        [(n, "r", day(week), dt.datetime(2025, 1, 6), listing, "Sale", price) for n, (week, listing, price) in enumerate(seen)],
        "sighting_id long, region string, scraped_on date, seen_at timestamp, listing_id string, listing_type string, price_usd int")
    found = {r.week_start: r.price_index for r in asking_price_index(rows.unionAll(rows)).collect()}
    assert found == {day(0): 100, day(1): pytest.approx(110), day(3): pytest.approx(132), day(2): None, day(4): None, day(5): None}
    dearer = F.when(F.col("listing_id") == "b", F.col("price_usd") * 7).otherwise(F.col("price_usd"))
    check(asking_price_index(rows.withColumn("price_usd", dearer)), {
        (r.region, r.week_start): (r.listings, r.price_index) for r in asking_price_index(rows).collect()})
    assert asking_price_index(rows.limit(0)).count() == 0
