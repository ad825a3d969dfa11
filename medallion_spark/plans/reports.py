"""Housing-market reports.

Every report takes *listing rows*: one row per listing carrying the measures and the
location and property attributes it needs.  Two inputs provide them with the same
values: silver rows directly (one column-pruned scan with the filters pushed into it),
or the published gold star flattened by ``listing_rows_from_gold`` (the fact with its
location, property and flag rows attached).  Medians are exact and computed without
gathering a group in one task (see ``functions.quantiles``).  Unless stated otherwise
a report reads only sale listings, whose ``listing_type`` is exactly ``'Sale'``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medallion_spark import contracts as C
from medallion_spark.functions.formatting import (
    percent_change_text,
    percent_text,
    round_half_even_int,
    whole_percent_half_up,
)
from medallion_spark.functions.quantiles import (
    approx_grouped_quantiles,
    grouped_median,
    grouped_medians,
    grouped_quantiles,
)
from medallion_spark.operators.ranking import align_counts, rank_descending, top_k
from medallion_spark.operators.star import attach_dimension
from medallion_spark.plans.listings import sale_rows

DEFAULT_MIN_LISTINGS = 100


def with_location(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Fact rows with the region and district of their location; none dropped."""
    return attach_dimension(fact, dim_location, "location_dim_id", C.LOCATION_KEYS)


def attach_location_report(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Every fact row with its measures and location text."""
    return with_location(fact, dim_location).select(
        "listing_id", "listing_type", "price_usd", "price_per_sqr", "rooms", "region", "district"
    )


def listing_rows_from_gold(fact: DataFrame, dim_location: DataFrame,
                           dim_property: DataFrame | None = None,
                           satellite: DataFrame | None = None) -> DataFrame:
    """Listing rows for the reports from the gold star: the fact with its location,
    and optionally its property attributes and flags, attached."""
    rows = with_location(fact, dim_location)
    if dim_property is not None:
        rows = attach_dimension(rows, dim_property, "property_dim_id", C.PROPERTY_KEYS)
    if satellite is not None:
        rows = rows.join(satellite, "listing_id", "left")
    return rows


def region_ranking(rows: DataFrame) -> DataFrame:
    """Per region: sale listings, the median sale price as a whole number (halves to
    even) and the rank by number of listings (ties share a rank and leave a gap)."""
    sales = sale_rows(rows)
    per_region = grouped_median(sales, ["region"], "price_usd", name="_median", count="listings")
    ranked = rank_descending(per_region, "listings", "rank")
    return ranked.select("region", "listings", round_half_even_int(F.col("_median")).alias("median"), "rank")


def district_unit_price_medians(rows: DataFrame,
                                more_than: int = DEFAULT_MIN_LISTINGS) -> DataFrame:
    """Median sale price per square metre per district name (namesakes in different
    regions merge), for districts with more than ``more_than`` sale listings."""
    sales = sale_rows(rows)
    return grouped_median(sales, ["district"], "price_per_sqr", name="median_usd_per_sqr",
                          count="listings", more_than=more_than).select(
        "district", "listings", "median_usd_per_sqr")


def most_expensive_districts(rows: DataFrame, k: int = 5,
                             more_than: int = DEFAULT_MIN_LISTINGS) -> DataFrame:
    """The ``k`` qualifying districts with the highest median unit price; a null median
    ranks above every number, ties go to the district name."""
    medians = district_unit_price_medians(rows, more_than)
    order = [F.col("median_usd_per_sqr").desc_nulls_first(), F.col("district").asc_nulls_last()]
    return top_k(medians, order, k).select("district", "median_usd_per_sqr")


def cheapest_districts(rows: DataFrame, k: int = 5,
                       more_than: int = DEFAULT_MIN_LISTINGS) -> DataFrame:
    """The ``k`` qualifying districts with the lowest median unit price; a null median
    ranks after every number, ties go to the district name."""
    medians = district_unit_price_medians(rows, more_than)
    order = [F.col("median_usd_per_sqr").asc_nulls_last(), F.col("district").asc_nulls_last()]
    return top_k(medians, order, k).select("district", "median_usd_per_sqr")


def region_price_category(rows: DataFrame) -> DataFrame:
    """Each region's median sale unit price against the unweighted mean of all regional
    medians: 'Above Average' only when strictly greater."""
    sales = sale_rows(rows)
    medians = grouped_median(sales, ["region"], "price_per_sqr", name="median_usd_per_sqr")
    # The mean is one row, so attaching it to every region is a broadcast of fixed size.
    mean = medians.agg(F.avg("median_usd_per_sqr").alias("average_price"))
    out = medians.crossJoin(F.broadcast(mean))
    return out.select(
        "region",
        "median_usd_per_sqr",
        F.when(F.col("median_usd_per_sqr") > F.col("average_price"), F.lit("Above Average"))
        .otherwise(F.lit("Below Average")).alias("price_per_sqr_category"),
        "average_price",
    )


def sale_rent_counts(rows: DataFrame) -> DataFrame:
    """Per region, sale and rent listing counts aligned by a full outer join."""
    typed = rows.where(F.col("listing_type").isin("Sale", "Rent"))
    counts = typed.groupBy("region", "listing_type").agg(F.count(F.lit(1)).alias("_n"))
    sales = counts.where(F.col("listing_type") == "Sale").select("region", F.col("_n").alias("sale_count"))
    rents = counts.where(F.col("listing_type") == "Rent").select("region", F.col("_n").alias("rent_count"))
    return align_counts(sales, rents, "region", "sale_count", "rent_count")


def sale_rent_share(rows: DataFrame) -> DataFrame:
    """Per region, sale and rent shares of sale plus rent listings as whole-percent
    text; each share rounds on its own, halves up."""
    counts = sale_rent_counts(rows)
    total = F.col("sale_count") + F.col("rent_count")
    return counts.select(
        "region",
        percent_text(whole_percent_half_up(F.col("sale_count"), total)).alias("sales_percentage"),
        percent_text(whole_percent_half_up(F.col("rent_count"), total)).alias("rent_percentage"),
    )


def price_step_by_rooms(rows: DataFrame, region: str = "Karadun City") -> DataFrame:
    """In one region: median sale price per room count, the previous room count's
    median (null rooms last) and the percentage change as text such as '45.88%'."""
    sales = sale_rows(rows).where(F.col("region") == region)
    medians = grouped_median(sales, ["rooms"], "price_usd", name="current")
    # One row per distinct room count: ordering them in one window is small.
    prev = F.lag("current").over(Window.orderBy(F.col("rooms").asc_nulls_last()))
    return medians.select("rooms", "current", prev.alias("previous")).select(
        "rooms", "current", "previous",
        percent_change_text(F.col("current"), F.col("previous")).alias("percentage_increase"),
    )


def listing_report(gold_fact: DataFrame, dim_property: DataFrame, dim_location: DataFrame,
                   satellite: DataFrame) -> DataFrame:
    """One flat row per listing: the fact with its property, location and flags."""
    prop_cols = C.PROPERTY_KEYS
    out = attach_dimension(gold_fact, dim_property, "property_dim_id", prop_cols)
    out = attach_dimension(out, dim_location, "location_dim_id", C.LOCATION_KEYS)
    out = out.join(satellite, "listing_id", "left")
    return out.select(*C.REPORT_COLUMNS)


def _price_medians_by(sales: DataFrame, key: str) -> DataFrame:
    return grouped_medians(sales, [key], {"median_price": "price_usd", "median_price_per_sqr": "price_per_sqr"},
                           count="listings")


def price_by_floor(rows: DataFrame) -> DataFrame:
    """Per floor: sale listings, median price and median price per square metre."""
    return _price_medians_by(sale_rows(rows), "floor")


def price_by_building_type(rows: DataFrame) -> DataFrame:
    """Per building type: sale listings, median price and median unit price."""
    return _price_medians_by(sale_rows(rows), "building_type")


def metro_price_by_rooms(rows: DataFrame) -> DataFrame:
    """Per room count: median sale price with and without a mentioned metro nearby and
    the percentage gap; listings whose metro flag is null are left out."""
    sales = sale_rows(rows).where(F.col("near_metro_mentioned").isNotNull())
    split = grouped_median(sales, ["rooms", "near_metro_mentioned"], "price_usd", name="_m", count="_n")
    per_rooms = split.groupBy("rooms").agg(
        F.sum("_n").alias("listings"),
        F.max(F.when(F.col("near_metro_mentioned"), F.col("_m"))).alias("median_price_metro"),
        F.max(F.when(~F.col("near_metro_mentioned"), F.col("_m"))).alias("median_price_no_metro"),
    )
    gap = ((F.col("median_price_metro") - F.col("median_price_no_metro"))
           / F.col("median_price_no_metro") * F.lit(100.0))
    return per_rooms.select("rooms", F.col("listings").cast("long").alias("listings"),
                            "median_price_metro", "median_price_no_metro", gap.alias("gap_percentage"))


def common_sizes(rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent (floor area, rooms) pairs among sale listings."""
    counts = sale_rows(rows).groupBy("total_area_m2", "rooms").agg(F.count(F.lit(1)).alias("listings"))
    order = [F.col("listings").desc(), F.col("total_area_m2").asc_nulls_last(), F.col("rooms").asc_nulls_last()]
    return top_k(counts, order, k)


def price_distribution_by_seller(rows: DataFrame) -> DataFrame:
    """Per seller type: count, minimum, quartiles and maximum of sale prices."""
    out = grouped_quantiles(
        sale_rows(rows), ["seller_type"], "price_usd",
        {"q1": 0.25, "median": 0.5, "q3": 0.75},
        count="listings", minimum="min_price", maximum="max_price",
    )
    return out.select("seller_type", "listings", "min_price", "q1", "median", "q3", "max_price")


def district_unit_price_by_region(rows: DataFrame,
                                  more_than: int = DEFAULT_MIN_LISTINGS) -> DataFrame:
    """Median sale unit price per (region, district), namesakes kept apart, for
    districts with more than ``more_than`` sale listings."""
    sales = sale_rows(rows)
    return grouped_median(sales, ["region", "district"], "price_per_sqr", name="median_usd_per_sqr",
                          count="listings", more_than=more_than)


def region_type_medians(rows: DataFrame) -> DataFrame:
    """Per (region, listing type) over all listings: count, median price and median
    unit price.  Listing types are compared exactly."""
    return grouped_medians(rows, ["region", "listing_type"],
                           {"median_price": "price_usd", "median_price_per_sqr": "price_per_sqr"},
                           count="listings")


def approx_region_median(rows: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Exact sale count and sketch-based approximate median price per region; rank
    error at most n / accuracy."""
    sales = sale_rows(rows)
    return approx_grouped_quantiles(sales, ["region"], "price_usd", {"median_price_approx": 0.5},
                                    count="listings", accuracy=accuracy)


def approx_district_unit_price_quantiles(rows: DataFrame,
                                         accuracy: int = 1000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of sale unit price per (region,
    district), with exact counts."""
    sales = sale_rows(rows)
    return approx_grouped_quantiles(sales, ["region", "district"], "price_per_sqr",
                                    {"p10": 0.1, "p50": 0.5, "p90": 0.9},
                                    count="listings", accuracy=accuracy)
