"""The analysts' standing questions, answered together from published gold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medallion_spark.plans import reports as R
from medallion_spark.plans.warehouse import Warehouse
from medallion_spark.sources.store import full_refresh

#: Per report: what builds it, what a row is about, and its number.
REPORTS = {
    "region_ranking": (R.region_ranking, "region", "median"),
    "most_expensive_districts": (R.most_expensive_districts, "district", "median_usd_per_sqr"),
    "cheapest_districts": (R.cheapest_districts, "district", "median_usd_per_sqr"),
    "region_price_category": (R.region_price_category, "region", "median_usd_per_sqr"),
    "sale_rent_share": (R.sale_rent_share, "region", "rtrim('%', sales_percentage)"),
    "price_step_by_rooms": (R.price_step_by_rooms, "rooms", "current"),
}


def publish_listing_view(wh: Warehouse, name: str = "vw_listing_report") -> None:
    """A temporary view ``name`` with one flat row per listing of the published gold tables."""
    g = wh.read_gold()
    report = R.listing_report(g.fact_listing, g.dim_property, g.dim_location, g.dim_listing_attributes)
    report.createOrReplaceTempView(name)


def publish_insights(wh: Warehouse) -> str:
    """Write every report in full as its own table and publish all of them, or none.

    One version of gold serves all reports.  Returns the published version."""
    g = wh.read_gold()
    rows = R.listing_rows_from_gold(g.fact_listing, g.dim_location)
    return full_refresh(wh.insights, {name: build(rows) for name, (build, _, _) in REPORTS.items()})


def read_insights(wh: Warehouse) -> DataFrame:
    """All rows of one published set: ``report``, ``item`` (region, district or number of
    rooms) and ``value``."""
    version = wh.insights.current()
    parts = [
        wh.insights.read(name, version=version).select(
            F.lit(name).alias("report"), F.col(item).cast("string").alias("item"),
            F.expr(value).cast("double").alias("value"))
        for name, (_, item, value) in REPORTS.items()
    ]
    return reduce(DataFrame.unionAll, parts)
