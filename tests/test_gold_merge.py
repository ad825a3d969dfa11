"""Gold merged load by load against the latest version of each listing."""

import datetime as dt
import os

import pytest

from medallion_spark import contracts as C
from medallion_spark.plans import jobs


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_merged_gold_holds_the_latest_versions(spark, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    columns = ["listing_id", *C.PROPERTY_KEYS, *C.LOCATION_KEYS, "listing_type", "price_usd", "date_scraped"]
    rows = jobs.gold_incremental_refresh(spark, data_dir).collect()
    latest = jobs.feed_latest_upsert(spark, data_dir).where("price_usd > 0").replace("adjacent_seperated", "adjacent_separated", "layout")
    assert sorted((tuple(r[c] for c in columns) for r in rows), key=str) == sorted(map(tuple, latest.select(*columns).collect()), key=str)
    for key, names in (("property_dim_id", C.PROPERTY_KEYS), ("location_dim_id", C.LOCATION_KEYS)):
        pairs = {(r[key], tuple(r[n] for n in names)) for r in rows}
        assert len(pairs) == len({k for k, _ in pairs}) == len({v for _, v in pairs})
