"""Approximate reports stay within the error bounds they state."""

import bisect
from collections import defaultdict

import pytest

from medallion_spark.plans import jobs
from medallion_spark.plans.listings import sale_rows
from medallion_spark.sources.tables import read_feed_rows

ACCURACY = 1000


def values_by(df, keys, value):
    groups = defaultdict(list)
    for row in df.select(*keys, value).collect():
        groups[tuple(row[k] for k in keys)].append(row[value])
    return groups


@pytest.mark.parametrize("job,keys,value,quantiles", [
    (jobs.approx_region_median, ["region"], "price_usd", {"median_price_approx": 0.5}),
    (jobs.approx_district_unit_price_quantiles, ["region", "district"], "price_per_sqr",
     {"p10": 0.1, "p50": 0.5, "p90": 0.9}),
])
def test_quantiles_have_nearly_the_wanted_rank(spark, sf001, job, keys, value, quantiles):
    groups = values_by(sale_rows(jobs.silver_rows(spark, sf001)), keys, value)
    found = job(spark, sf001).collect()
    assert len(found) == len(groups)
    for row in found:
        rows = groups[tuple(row[k] for k in keys)]
        ordered = sorted(float(v) for v in rows if v is not None)
        assert row.listings == len(rows)
        for name, q in quantiles.items():
            if not ordered:
                assert row[name] is None
                continue
            lowest, highest = bisect.bisect_left(ordered, row[name]), bisect.bisect_right(ordered, row[name])
            allowed = len(ordered) / ACCURACY + 1
            assert lowest < highest and lowest - allowed <= q * len(ordered) <= highest + allowed


def test_distinct_listings_are_close_to_the_exact_number(spark, sf001):
    groups = values_by(read_feed_rows(spark, sf001), ["region"], "listing_id")
    found = jobs.approx_distinct_listings_by_region(spark, sf001).collect()
    assert len(found) == len(groups)
    for row in found:
        ids = groups[row.region,]
        exact = len(set(ids) - {None})
        # The stated 1% is a standard deviation.
        assert row.rows == len(ids) and abs(row.listings_approx - exact) <= 0.04 * exact + 1
