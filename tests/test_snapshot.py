import datetime as dt

import pytest
from medallion_spark import contracts as C
from medallion_spark.streaming.feed_ingest import FEED_ROW_SCHEMA, MANIFEST_SCHEMA


def _feed(spark, *lines):
    """Made-up feed lines of one file, and its manifest row."""
    rows = []
    for number, (listing_id, price, day) in enumerate(lines):
        fields = {"listing_id": listing_id, "price_usd": price, "date_scraped": day}
        rows.append((1, number, *[fields.get(c) for c in C.LISTING_COLUMNS]))
    manifest = [(1, "f", dt.datetime(2025, 1, 8), 1, C.FEED_HEADER, len(rows), None)]
    return spark.createDataFrame(rows, FEED_ROW_SCHEMA), spark.createDataFrame(manifest, MANIFEST_SCHEMA)


def _prices(df):
    return {r.listing_id: float(r.price_usd) for r in df.collect()}


def test_readers_of_gold_see_one_load(spark, sf0001):
    from medallion_spark.plans import jobs
    from medallion_spark.plans.listings import sale_rows

    silver, seen = jobs.silver_rows(spark, sf0001), {}
    for row in jobs.gold_snapshot_consistency(spark, sf0001).collect():
        seen.setdefault(row.version, {})[row.table_name] = row.rows
    expected = [{"fact_listing": load.count(), "dim_listing_attributes": load.count(),
                 "dim_property": load.select(*C.PROPERTY_KEYS).distinct().count(),
                 "dim_location": load.select(*C.LOCATION_KEYS).distinct().count()}
                for load in (sale_rows(silver), silver)]
    assert list(seen.values()) == expected
    assert expected[0]["fact_listing"] < expected[1]["fact_listing"]
