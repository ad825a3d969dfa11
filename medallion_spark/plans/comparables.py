"""What similar listings suggest a listing should cost.

Listings are similar if they agree in region, district, type and rooms; the nearest in
floor area come first, then those on the nearest floor.  Nobody looks at all listings of a
district.  Listings equal in area and floor share a cell, and only the few smallest ids of
a cell can be among anyone's nearest.  From its own area the search widens to the next
smaller and larger areas until enough listings are found.  Its cost follows the number of
different areas and floors, not the number of listings in a busy district.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ALIKE = ["region", "district", "listing_type", "rooms"]
AREA = "total_area_m2"
COMPARABLES = 5


def nearest_by_cell(offered: DataFrame, k: int) -> DataFrame:
    """For each group of alike listings, area and floor: ``nearest``, the ``k`` listings
    nearest to that cell and one more, as the one who asks may be among them."""
    in_cell = Window.partitionBy(*ALIKE, AREA, "floor").orderBy("listing_id")
    areas = (offered.withColumn("place", F.row_number().over(in_cell)).where(F.col("place") <= k + 1)
             .groupBy(*ALIKE, AREA).agg(F.collect_list(F.struct(AREA, "floor", "listing_id", "price_per_sqr")).alias("held")))
    around = Window.partitionBy(*ALIKE).orderBy(AREA).rowsBetween(-k, k)
    away = lambda held: F.abs(held[0][AREA] - F.col(AREA))
    nearer = lambda held: F.aggregate(F.filter("around", lambda other: away(other) < away(held)), F.lit(0),
                                      lambda n, other: n + F.size(other))
    reached = areas.withColumn("around", F.collect_list("held").over(around)).select(
        *ALIKE, AREA, F.explode(F.array_distinct(F.transform("held", lambda x: x["floor"]))).alias("floor"),
        F.flatten(F.filter("around", lambda held: nearer(held) <= k)).alias("reached"))
    ranked = F.array_sort(F.transform("reached", lambda x: F.struct(
        F.abs(x[AREA] - F.col(AREA)).alias("area_gap"), F.abs(x["floor"] - F.col("floor")).alias("floor_gap"),
        x["listing_id"].alias("listing_id"), x["price_per_sqr"].cast("double").alias("unit_price"))))
    return reached.select(*ALIKE, AREA, "floor", F.slice(ranked, 1, k + 1).alias("nearest"))


def comparable_listings(listings: DataFrame, k: int = COMPARABLES) -> DataFrame:
    """Each listing with its ``comparables`` (ids of the ``k`` most similar ones, nearest
    first, or of all if there are fewer), ``suggested_price``, their median price per square
    metre times its own area, and ``ratio``, its price divided by that.

    Without comparables the list is empty and the prices are null.  Listings without a
    positive price, area or price per square metre, or with a null in what is compared, are
    left out on both sides.
    """
    offered = (listings.where(f"price_usd > 0 and {AREA} > 0 and price_per_sqr > 0").dropna(subset=[*ALIKE, "floor"])
               .select("listing_id", *ALIKE, AREA, "floor", "price_usd", "price_per_sqr"))
    others = F.slice(F.filter("nearest", lambda x: x["listing_id"] != F.col("listing_id")), 1, k)
    found = offered.join(nearest_by_cell(offered, k), [*ALIKE, AREA, "floor"]).withColumn("others", others)
    found = found.withColumn("prices", F.array_sort("others.unit_price"))
    middle = (F.get("prices", F.expr("(size(prices) - 1) div 2")) + F.get("prices", F.expr("size(prices) div 2"))) / 2
    suggested = found.withColumn("suggested_price", middle * F.col(AREA).cast("double"))
    return suggested.select("listing_id", F.col("others.listing_id").alias("comparables"), "suggested_price",
                            (F.col("price_usd").cast("double") / F.col("suggested_price")).alias("ratio"))
