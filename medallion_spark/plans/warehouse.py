"""Loads of the bronze, silver and gold layers, and the end-to-end refresh.

Every load is a full refresh through ``sources.store``: new tables are written beside
the published ones, read back, checked, and only then published, so a failed or
interrupted load leaves the previous tables readable.  Results are deterministic for
the same input (surrogate keys included), so rerunning after a stop reaches the same
end state as one uninterrupted run.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medallion_spark import contracts as C
from medallion_spark.operators import quality as Q
from medallion_spark.plans import checks as K
from medallion_spark.operators.star import build_fact, build_satellite
from medallion_spark.plans.listings import Gold, build_dim_location, build_dim_property, build_silver
from medallion_spark.sources import feed as FD
from medallion_spark.sources.store import LayerStore, full_refresh, reject_empty_segment
from medallion_spark.sources.tables import read_feed_files, read_feed_rows

log = logging.getLogger(__name__)

GOLD_TABLE_NAMES = ["dim_property", "dim_location", "fact_listing", "dim_listing_attributes"]
REFRESH_TABLES = ["bronze", "silver"] + GOLD_TABLE_NAMES
GOLD_COLUMNS = {
    "dim_property": C.DIM_PROPERTY.columns,
    "dim_location": C.DIM_LOCATION.columns,
    "fact_listing": C.FACT_COLUMNS,
    "dim_listing_attributes": C.SATELLITE_COLUMNS,
}

StepHook = Callable[[str], None]


@dataclass
class Warehouse:
    """The three layers and the bronze load log under one root folder."""

    spark: SparkSession
    root: str

    def __post_init__(self):
        self.bronze = LayerStore(self.spark, self.root, "bronze")
        self.silver = LayerStore(self.spark, self.root, "silver")
        self.gold = LayerStore(self.spark, self.root, "gold")
        self.load_log = LayerStore(self.spark, self.root, "bronze_load_log")
        self.insights = LayerStore(self.spark, self.root, "insights")

    def read_bronze(self) -> DataFrame:
        return self.bronze.read("listings", C.LISTING_SCHEMA, C.LISTING_COLUMNS)

    def read_silver(self) -> DataFrame:
        return self.silver.read("listings", columns=C.SILVER_COLUMNS)

    def read_gold(self, version: str | None = None) -> Gold:
        """All four gold tables from one published version (one pointer lookup)."""
        v = version or self.gold.current()
        if v is None:
            raise LookupError("gold has no published version")
        t = {n: self.gold.read(n, C.FACT_SCHEMA if n == "fact_listing" else None, GOLD_COLUMNS[n], v)
             for n in GOLD_TABLE_NAMES}
        return Gold(t["dim_property"], t["dim_location"], t["fact_listing"], t["dim_listing_attributes"])


def enforcer(make_checks: Callable[[dict[str, DataFrame]], list[DataFrame]], layer: str,
             report_only: Collection[str] = ()):
    """A check step for ``full_refresh``: any FAIL but those of ``report_only`` rejects the load."""
    def run(tables: dict[str, DataFrame]) -> None:
        Q.enforce(Q.quality_report({layer: make_checks(tables)}), report_only)
    return run


def load_attempts(files: DataFrame, feed: DataFrame) -> DataFrame:
    """Every landed file as one strict load attempt, in landing order (ties by file
    id), with whether it is accepted and the first reason it is not."""
    status = FD.file_load_status(files, feed)
    order = files.select("file_id", "file_name", "landed_at")
    return order.join(status, "file_id").select(
        "file_id", "file_name", "landed_at", "accepted", "reason"
    )


def bronze_load(wh: Warehouse, files: DataFrame, feed: DataFrame,
                checks: Callable[[dict[str, DataFrame]], None] | None = None,
                on_step: StepHook | None = None) -> bool:
    """Load landed files into bronze, one strict full-refresh attempt per file.

    A file is rejected whole on a bad header, a failing value, a missing id or price,
    or a repeated id; a rejected attempt leaves bronze as it was, and an accepted one
    replaces it.  Applying the attempts in landing order therefore leaves the rows of
    the last accepted file, so only that file is written and published.  Every
    attempt's outcome is recorded in the load log.  Returns whether bronze was replaced.
    """
    attempts = load_attempts(files, feed)
    full_refresh(wh.load_log, {"attempts": attempts}, on_step=on_step)
    outcomes = wh.load_log.read("attempts")
    last = (outcomes.where("accepted")
            .agg(F.max_by("file_id", F.struct("landed_at", "file_id")).alias("file_id"))
            .collect()[0]["file_id"])
    if last is None:
        return False
    rows = FD.conform_types(feed.where(F.col("file_id") == F.lit(last))).select(*C.LISTING_COLUMNS)
    full_refresh(wh.bronze, {"listings": rows}, checks=checks,
                 schemas={"listings": C.LISTING_SCHEMA}, on_step=on_step)
    return True


def bronze_load_csv(wh: Warehouse, path: str, multi_line: bool = True,
                    checks: Callable[[dict[str, DataFrame]], None] | None = None,
                    on_step: StepHook | None = None) -> str:
    """Load one CSV drop (a file or a folder of files) into bronze as a full refresh.

    The read is strict (declared columns, header in order, malformed rows fail) and
    every field goes through the strict conversion; any failure rejects the whole
    load and leaves the published bronze as it was.  Returns the published version.
    """
    from medallion_spark.sources.csv import load_csv

    rows = load_csv(wh.spark, path, multi_line)
    return full_refresh(wh.bronze, {"listings": rows}, checks=checks,
                        schemas={"listings": C.LISTING_SCHEMA}, on_step=on_step)


def silver_load(wh: Warehouse, bronze: DataFrame, loaded_at: dt.datetime | None = None,
                checks: Callable[[dict[str, DataFrame]], None] | None = None,
                on_step: StepHook | None = None) -> str:
    """Clean bronze into silver and publish it as a full refresh; one load stamp for
    every row.  Returns the published version."""
    at = loaded_at or dt.datetime.now(dt.timezone.utc)
    return full_refresh(wh.silver, {"listings": build_silver(bronze, at)}, checks=checks, on_step=on_step)


def stage_dimensions(wh: Warehouse, silver: DataFrame, version: str) -> Gold:
    """Write both dimensions into ``version`` (unpublished).  The fact and the satellite
    stay lazy; the fact looks its keys up in the written dimensions, broadcasting a
    dimension only when its counted size is small."""
    store = wh.gold
    store.write(version, "dim_property", build_dim_property(silver))
    store.write(version, "dim_location", build_dim_location(silver))
    prop = store.read("dim_property", version=version)
    loc = store.read("dim_location", version=version)
    fact = build_fact(silver, [
        (prop, C.PROPERTY_KEYS, "property_dim_id", prop.count()),
        (loc, C.LOCATION_KEYS, "location_dim_id", loc.count()),
    ], C.FACT_COLUMNS)
    return Gold(prop, loc, fact, build_satellite(silver, "listing_id", C.SATELLITE_FLAGS))


def stage_gold(wh: Warehouse, silver: DataFrame, version: str, on_step: StepHook | None = None) -> Gold:
    """Write the four gold tables of one load into ``version`` (unpublished) and return
    them as read back.  The fact has one storage segment per listing type, so sale-only
    reads touch only sales; an empty-string type fails the load.
    """
    def step(name: str) -> None:
        if on_step is not None:
            on_step(name)

    store = wh.gold
    step("write:gold.dimensions")
    star = stage_dimensions(wh, silver, version)
    step("write:gold.fact_listing")
    store.write(version, "fact_listing", reject_empty_segment(star.fact_listing, "listing_type"), ["listing_type"])
    step("write:gold.dim_listing_attributes")
    store.write(version, "dim_listing_attributes", star.dim_listing_attributes)
    return wh.read_gold(version)


def gold_load(wh: Warehouse, silver: DataFrame,
              checks: Callable[[Gold], list[DataFrame]] | None = None,
              on_step: StepHook | None = None) -> str:
    """Rebuild the four gold tables as one unit and publish them together.

    The tables are staged in a new version (``stage_gold``); primary, natural and
    foreign keys and required columns are checked on the written tables before the one
    pointer switch, and any failure keeps the old gold.  ``checks`` adds to these; its checks
    of values are only reported.
    """
    store = wh.gold
    version = store.new_version()
    try:
        written = stage_gold(wh, silver, version, on_step)
        if on_step is not None:
            on_step("check:gold")
        report = Q.quality_report({"gold": K.gold_constraint_checks(written)
                                   + (checks(written) if checks else [])})
        Q.enforce(report, K.VALUE_CHECKS)
        if on_step is not None:
            on_step("publish:gold")
        store.publish(version)
    except BaseException:
        if store.current() != version:
            store.discard(version)
        raise
    return version


def table_counts(wh: Warehouse) -> dict[str, int]:
    """Readable row counts of every warehouse table; 0 for a table never published."""
    counts = {}
    counts["bronze"] = wh.read_bronze().count() if wh.bronze.current() else 0
    counts["silver"] = wh.read_silver().count() if wh.silver.current() else 0
    if wh.gold.current():
        g = wh.read_gold()
        for name, df in g.tables().items():
            counts[name] = df.count()
    else:
        counts.update({n: 0 for n in GOLD_TABLE_NAMES})
    return counts


def warehouse_refresh(spark: SparkSession, feed_dir: str, warehouse_root: str,
                      as_of: dt.date | None = None, loaded_at: dt.datetime | None = None,
                      on_step: StepHook | None = None) -> list[dict]:
    """Feed files to bronze, silver and gold, each layer checked before publishing.

    A layer with an empty table, a broken key, a missing price or a fact that differs from
    silver in its number of rows is not published, and the run stops there, leaving it and
    every later layer as they were.  Value checks (prices, rooms, build years, size of the
    property dimension) are reported and stop nothing.  The result of every check is logged.
    Returns one entry per table:
    ``table_name``, readable ``rows`` after the run and ``status`` ('published' when
    this run replaced it, else 'kept').  Row counts and durations are logged per layer.
    """
    wh = Warehouse(spark, warehouse_root)
    before = {"bronze": wh.bronze.current(), "silver": wh.silver.current(), "gold": wh.gold.current()}
    files, feed = read_feed_files(spark, feed_dir), read_feed_rows(spark, feed_dir)
    try:
        t = time.perf_counter()
        replaced = bronze_load(wh, files, feed, on_step=on_step,
                               checks=enforcer(lambda ts: K.bronze_checks(ts["listings"]), "bronze", K.VALUE_CHECKS))
        log.info("bronze: replaced=%s in %.1fs", replaced, time.perf_counter() - t)
        if wh.bronze.current() is not None:
            t = time.perf_counter()
            silver_load(wh, wh.read_bronze(), loaded_at, on_step=on_step,
                        checks=enforcer(lambda ts: K.silver_load_checks(ts["listings"], as_of), "silver", K.VALUE_CHECKS))
            log.info("silver: published in %.1fs", time.perf_counter() - t)
            t = time.perf_counter()
            silver = wh.read_silver()
            gold_load(wh, silver.drop(C.LOAD_STAMP_COLUMN),
                      checks=lambda g: K.gold_refresh_checks(silver, g), on_step=on_step)
            log.info("gold: published in %.1fs", time.perf_counter() - t)
    except Q.QualityError as err:
        log.warning("refresh stopped: %s", err)
    counts = table_counts(wh)
    after = {"bronze": wh.bronze.current(), "silver": wh.silver.current(), "gold": wh.gold.current()}
    layer_of = {"bronze": "bronze", "silver": "silver", **{n: "gold" for n in GOLD_TABLE_NAMES}}
    out = []
    for name in REFRESH_TABLES:
        layer = layer_of[name]
        changed = after[layer] is not None and after[layer] != before[layer]
        out.append({"table_name": name, "rows": counts[name], "status": "published" if changed else "kept"})
        log.info("%s: %d rows (%s)", name, counts[name], out[-1]["status"])
    return out


def write_segmented(df: DataFrame, path: str, by: str = "listing_type") -> None:
    """Write ``df`` with one storage segment per exact value of ``by`` (null its own),
    so a read filtered on ``by`` lists only that segment.  An empty-string value fails
    the write, since it would read back as null."""
    reject_empty_segment(df, by).write.mode("errorifexists").partitionBy(by).parquet(path)


def read_segmented(spark: SparkSession, path: str, schema, columns: list[str]) -> DataFrame:
    """Read a segmented table back with its declared types and original column order."""
    return spark.read.schema(schema).parquet(path).select(*columns)
