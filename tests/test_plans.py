"""Physical plans: filters reach the scan, segments prune, no Python in the reports."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from medallion_spark import contracts as C
from medallion_spark.plans import jobs
from medallion_spark.plans.warehouse import read_segmented, write_segmented


def _plan(df):
    # Print scan metadata (filters, schema) in full rather than truncated.
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_scan_prunes_and_pushes_filters(spark, sf001):
    import re

    plan = _plan(jobs.region_ranking(spark, sf001))
    pushed = re.findall(r"PushedFilters: \[([^]]*)", plan)
    assert pushed and all("GreaterThan(price_usd,0.00)" in p for p in pushed), plan
    data_filters = re.findall(r"DataFilters: \[([^]]*)", plan)
    assert data_filters and all(re.search(r"listing_type#\d+ = Sale", f) for f in data_filters), plan
    assert "ReadSchema: struct<price_usd:decimal(12,2),listing_type:string,region:string>" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_no_report_runs_python(spark, sf001):
    for name in ["most_expensive_districts", "price_by_floor", "metro_price_by_rooms",
                 "price_distribution_by_seller", "sale_rent_share", "price_step_by_rooms"]:
        plan = _plan(getattr(jobs, name)(spark, sf001))
        assert "EvalPython" not in plan, name


@pytest.mark.parametrize("name", ["region_ranking", "price_by_floor", "price_by_building_type",
                                  "region_type_medians", "dim_property", "dim_location"])
def test_listings_are_scanned_once(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    df.collect()  # shared shuffles show in the final plan only
    assert _plan(df).split("== Initial Plan ==")[0].count("FileScan") == 1


def test_sale_reads_touch_only_the_sale_segment(spark, sf001):
    path = os.path.join(tempfile.mkdtemp(prefix="segments-"), "fact")
    write_segmented(jobs.gold(spark, sf001).fact_listing, path)
    sales = read_segmented(spark, path, C.FACT_SCHEMA, C.FACT_COLUMNS).where(F.col("listing_type") == "Sale")
    plan = _plan(sales)
    import re

    assert re.search(r"PartitionFilters: \[[^]]*\(listing_type#\d+ = Sale\)", plan), plan
    assert sales.columns == C.FACT_COLUMNS


def test_empty_segment_value_fails_the_write(spark):
    df = spark.createDataFrame([("a", "")], "listing_id string, listing_type string")
    path = os.path.join(tempfile.mkdtemp(prefix="segments-"), "bad")
    try:
        write_segmented(df, path)
        raised = False
    except Exception:
        raised = True
    assert raised
