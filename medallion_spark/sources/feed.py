"""The raw scrape feed: landed files and their lines as text.

``feed_rows`` holds one row per CSV line (``file_id``, ``line_no`` and the 50 listing
fields as text, null for an unquoted empty field); ``feed_files`` is the manifest of
landed files.  A line may be delivered twice as an identical row.

Per-file results never gather a file's lines in one task: they first aggregate by a
finer key (``file_id`` with ``line_no`` or ``listing_id``), so a file holding a third
of all lines is spread over many tasks, and only per-key partial results reach the
per-file step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medallion_spark import contracts as C
from medallion_spark.functions.conversions import convert

LINE_KEY = ["file_id", "line_no"]


def conversions(columns: list[str] | None = None) -> list[tuple[str, Column, Column]]:
    """``(name, typed, bad)`` for each listing column read from its raw text."""
    types = dict(C.LISTING_FIELDS)
    out = []
    for name in columns or C.LISTING_COLUMNS:
        typed, bad = convert(F.col(name), types[name], C.TEXT_LENGTH_LIMITS.get(name))
        out.append((name, typed, bad))
    return out


def bad_columns(columns: list[str] | None = None) -> Column:
    """Names of the fields that fail conversion, in feed order; empty if none."""
    return F.array_compact(F.array(*[F.when(bad, F.lit(name)) for name, _, bad in conversions(columns)]))


def conform_types(feed: DataFrame, keys: list[str] = LINE_KEY) -> DataFrame:
    """Every row typed: ``keys``, the 50 columns (null where conversion fails) and
    ``bad_columns``.  No shuffle.

    The converted values and then the names of failing fields pass through generators.
    Each value is computed once, and a filter on ``bad_columns`` refers to a plain column:
    as an expression over 50 others, the optimizer would try every way to rewrite it.
    """
    typed = F.struct(*[value.alias(name) for name, value, _ in conversions()])
    both = feed.select(*keys, *C.LISTING_COLUMNS, F.explode(F.array(typed)).alias("_typed"))
    failing = F.array_compact(F.array(*[
        F.when(F.col(name).isNotNull() & F.col(f"_typed.{name}").isNull(), F.lit(name)) for name in C.LISTING_COLUMNS
    ]))
    return (both.select(*keys, "_typed", F.explode(F.array(failing)).alias("bad_columns"))
            .select(*keys, "_typed.*", "bad_columns"))


def quarantine(feed: DataFrame) -> DataFrame:
    """One row per distinct failing field: ``file_id``, ``line_no``, ``column_name`` and
    the field's raw text.  Failing fields are picked out before any shuffle, so only
    they are deduplicated (repeated identical lines give one row)."""
    conv = conversions()
    failing = F.array_compact(F.array(*[
        F.when(bad, F.struct(F.lit(name).alias("column_name"), F.col(name).alias("raw_value")))
        for name, _, bad in conv
    ]))
    return (
        feed.select(*LINE_KEY, F.explode(failing).alias("_f"))
        .select(*LINE_KEY, "_f.column_name", "_f.raw_value")
        .dropDuplicates(LINE_KEY + ["column_name"])
    )


def clean_lines(feed: DataFrame, files: DataFrame, require: Column | None = None) -> DataFrame:
    """Distinct lines of files with a correct header that convert with no violation:
    ``file_id``, ``line_no`` and the 50 typed columns; ``require`` adds a condition on
    the typed row.

    Rows equal in (file_id, line_no) are identical copies, so removing whole-row
    duplicates keeps one row per line; it hashes the rows (no sort) after every filter
    has run.
    """
    good_files = files.where(header_ok()).select("file_id")
    typed = conform_types(feed.join(good_files, "file_id", "left_semi"))
    keep = F.size("bad_columns") == 0
    if require is not None:
        keep = keep & require
    return typed.where(keep).drop("bad_columns").distinct()


def header_ok(column: str = "header") -> Column:
    """The header is exactly the 50 listing column names joined by commas; null fails."""
    return F.coalesce(F.col(column) == F.lit(C.FEED_HEADER), F.lit(False))


def repeated_lines(feed: DataFrame) -> DataFrame:
    """``(file_id, line_no)`` pairs occurring on more than one row, with ``copies``."""
    return (feed.groupBy(*LINE_KEY).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def file_validation(files: DataFrame, feed: DataFrame) -> DataFrame:
    """Per landed file: header check, rows received (repeats included), distinct lines
    and whether the distinct lines match the declared row count."""
    lines = feed.groupBy(*LINE_KEY).agg(F.count(F.lit(1)).alias("_copies"))
    per_file = lines.groupBy("file_id").agg(
        F.sum("_copies").alias("rows_received"), F.count(F.lit(1)).alias("distinct_lines")
    )
    out = files.select("file_id", "file_name", "header", "declared_rows").join(per_file, "file_id", "left")
    distinct_lines = F.coalesce(F.col("distinct_lines"), F.lit(0))
    return out.select(
        "file_id",
        "file_name",
        header_ok().alias("header_ok"),
        F.coalesce(F.col("rows_received"), F.lit(0)).cast("long").alias("rows_received"),
        distinct_lines.cast("long").alias("distinct_lines"),
        (F.col("declared_rows") == distinct_lines).alias("count_ok"),
    )


def id_profile(feed: DataFrame) -> DataFrame:
    """Per file: rows with a failing field, a null listing id, a null price, and the
    number of non-null listing ids on two or more rows (identical repeats count).

    The first aggregation runs per ``(file_id, listing_id)``, which spreads a large file
    over many tasks; the per-file step then sees one row per id.
    """
    has_bad = F.size(bad_columns()) > 0
    per_id = feed.groupBy("file_id", "listing_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(has_bad).alias("_bad"),
        F.count_if(F.col("price_usd").isNull()).alias("_no_price"),
    )
    return per_id.groupBy("file_id").agg(
        F.sum("_bad").alias("bad_rows"),
        F.coalesce(F.sum(F.when(F.col("listing_id").isNull(), F.col("_n"))), F.lit(0)).alias("null_ids"),
        F.sum("_no_price").alias("null_prices"),
        F.count_if(F.col("listing_id").isNotNull() & (F.col("_n") > 1)).alias("repeated_ids"),
    )


# Reasons a strict all-or-nothing load rejects a file, in the order they are checked.
REJECT_REASONS = ["header", "bad_value", "missing_id", "missing_price", "repeated_id"]


def file_load_status(files: DataFrame, feed: DataFrame) -> DataFrame:
    """Per landed file: whether a strict load accepts it, and the first reason if not."""
    prof = files.select("file_id", "header").join(id_profile(feed), "file_id", "left")
    def n(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)) > 0

    reason = (
        F.when(~header_ok(), F.lit("header"))
        .when(n("bad_rows"), F.lit("bad_value"))
        .when(n("null_ids"), F.lit("missing_id"))
        .when(n("null_prices"), F.lit("missing_price"))
        .when(n("repeated_ids"), F.lit("repeated_id"))
    )
    return prof.select("file_id", reason.isNull().alias("accepted"), reason.alias("reason"))


def late_rows(files: DataFrame, feed: DataFrame, late_days: int = 7) -> DataFrame:
    """Per landed file: distinct lines, lines scraped more than ``late_days`` before the
    file's landing date (UTC), and the largest such delay in days."""
    scraped, _ = convert(F.col("date_scraped"), dict(C.LISTING_FIELDS)["date_scraped"])
    lines = feed.groupBy(*LINE_KEY).agg(F.max(scraped).alias("_scraped"))
    per_day = lines.groupBy("file_id", "_scraped").agg(F.count(F.lit(1)).alias("_n"))
    # The UTC calendar day of the landing instant, whatever the session's time zone.
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("landed_at")) / 86400).cast("int"))
    landed = files.select("file_id", utc_day.alias("_landed"))
    delay = F.datediff(F.col("_landed"), F.col("_scraped"))
    joined = landed.join(per_day, "file_id", "left")
    return joined.groupBy("file_id").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("lines"),
        F.coalesce(F.sum(F.when(delay > late_days, F.col("_n"))), F.lit(0)).cast("long").alias("late_lines"),
        F.max(delay).cast("int").alias("max_delay_days"),
    )


def approx_distinct_listings_by_region(feed: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per raw region text: exact row count and a HyperLogLog++ estimate of distinct
    non-null listing ids.  The sketches merge across tasks, so a hot region is never
    gathered in one place."""
    return feed.groupBy("region").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("listing_id", relative_error).cast("double").alias("listings_approx"),
    )


def rescrape_price_changes(feed: DataFrame, files: DataFrame) -> DataFrame:
    """Per listing id seen on two or more distinct clean feed lines: how many, the first
    and last scrape dates and prices, and the percentage change from first to last (null
    where the first price is 0).

    Lines are ordered by (date_scraped, landing time, file, line), nulls first; first
    and last are picked by aggregates that combine partial results before the shuffle
    on listing id, so no listing's lines are sorted.
    """
    lines = clean_lines(feed, files, F.col("listing_id").isNotNull() & F.col("price_usd").isNotNull())
    lines = lines.join(files.select("file_id", "landed_at"), "file_id")
    order = F.struct("date_scraped", "landed_at", "file_id", "line_no")
    seen = F.struct("date_scraped", "price_usd")
    per_id = lines.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("scrapes"),
        F.min_by(seen, order).alias("_first"),
        F.max_by(seen, order).alias("_last"),
    ).where(F.col("scrapes") >= 2)
    first_price, last_price = F.col("_first.price_usd"), F.col("_last.price_usd")
    return per_id.select(
        "listing_id",
        "scrapes",
        F.col("_first.date_scraped").alias("first_scraped"),
        F.col("_last.date_scraped").alias("last_scraped"),
        first_price.alias("first_price"),
        last_price.alias("last_price"),
        (F.try_divide(last_price - first_price, first_price) * F.lit(100)).cast("double").alias("change_pct"),
    )
