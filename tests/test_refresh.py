"""The end-to-end refresh over a feed without faults, and the reports answered from its gold."""

import datetime as dt
import logging

import pytest
from helpers import listing_rows
from pyspark.sql import functions as F

from medallion_spark import contracts as C
from medallion_spark.plans import insights, jobs
from medallion_spark.plans import warehouse as WH


class Stopped(Exception):
    pass


def land(spark, folder, rows):
    """One landed file with the given listings."""
    listings = listing_rows(spark, rows)
    (listings.select(F.lit("f1").alias("file_id"), F.substring("listing_id", 3, 9).cast("int").alias("line_no"),
                     *[F.col(c).cast("string").alias(c) for c in C.LISTING_COLUMNS])
     .write.parquet(str(folder / "feed_rows.parquet")))
    landed = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    (spark.createDataFrame([("f1", "drop.csv", C.FEED_HEADER, 6, landed, 1000)],
                           "file_id string, file_name string, header string, declared_rows bigint, "
                           "landed_at timestamp, byte_size bigint")
     .write.parquet(str(folder / "feed_files.parquet")))
    return str(folder)


@pytest.fixture
def clean_feed(spark, tmp_path):
    """Six lines, made up for the test."""
    return land(spark, tmp_path, [{"region": f"Region {n % 2}", "rooms": n % 3, "price_usd": 100 + n,
                                   "price_per_sqr": 10 + n} for n in range(6)])


def test_refresh_publishes_every_table_after_a_stop_at_any_step(spark, clean_feed, tmp_path):
    steps = []
    expected = WH.warehouse_refresh(spark, clean_feed, str(tmp_path / "whole"), on_step=steps.append)
    assert {r["status"] for r in expected} == {"published"}
    assert {r["table_name"]: r["rows"] for r in expected}["fact_listing"] == 6
    assert steps[-1] == "publish:gold"

    root = str(tmp_path / "stopped")
    for stop in steps:
        def on_step(name, stop=stop):
            if name == stop:
                raise Stopped(name)

        with pytest.raises(Stopped):
            WH.warehouse_refresh(spark, clean_feed, root, on_step=on_step)
        assert set(WH.table_counts(WH.Warehouse(spark, root)).values()) <= {0, 6}
    assert WH.warehouse_refresh(spark, clean_feed, root) == expected
    whole, stopped = WH.Warehouse(spark, str(tmp_path / "whole")), WH.Warehouse(spark, root)
    for name, rows in whole.read_gold().tables().items():
        assert sorted(rows.collect(), key=str) == sorted(stopped.read_gold().tables()[name].collect(), key=str), name


def test_refresh_reports_bad_values_and_goes_on(spark, tmp_path, caplog):
    feed = land(spark, tmp_path, [{"price_usd": 0}, {"price_usd": -5}, {"rooms": -1}, {"build_year": 1700}])
    with caplog.at_level(logging.INFO):
        result = WH.warehouse_refresh(spark, feed, str(tmp_path / "warehouse"))
    assert {r["status"] for r in result} == {"published"}
    rows = {r["table_name"]: r["rows"] for r in result}
    assert rows["bronze"] == 4 and rows["silver"] == rows["fact_listing"] == 2
    reported = {(r.args["layer"], r.args["check"]): r.args["status"] for r in caplog.records if r.msg == "check %s"}
    assert {k for k, status in reported.items() if status == "FAIL"} == {
        ("bronze", "positive_price"), ("silver", "non_negative_rooms"), ("silver", "build_year_range")}
    assert reported["gold", "not_empty:dim_location"] == "PASS"


def test_refresh_stops_at_an_empty_table(spark, tmp_path):
    feed = land(spark, tmp_path, [{"price_usd": 0}, {"price_usd": -5}])
    result = WH.warehouse_refresh(spark, feed, str(tmp_path / "warehouse"))
    assert [(r["rows"], r["status"]) for r in result] == [(2, "published")] + 5 * [(0, "kept")]


def test_insights_match_the_single_reports(spark, sf001):
    found = {}
    for row in jobs.market_insights(spark, sf001).collect():
        found.setdefault(row["report"], []).append((row["item"], row["value"]))
    assert set(found) == set(insights.REPORTS)
    for name, (_, item, value) in insights.REPORTS.items():
        single = getattr(jobs, name)(spark, sf001).select(F.col(item).cast("string"), F.expr(value).cast("double"))
        assert sorted(found[name], key=str) == sorted(map(tuple, single.collect()), key=str), name
