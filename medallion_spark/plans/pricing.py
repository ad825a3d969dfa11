"""Prices that stand out, and what drives prices."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medallion_spark.functions.quantiles import group_key, grouped_median

MARKET = ["region", "district", "listing_type"]


def price_outliers(listings: DataFrame, factor: float = 3, more_than: int = 100) -> DataFrame:
    """Listings whose price per square metre is over ``factor`` times the median of their
    region, district and listing type, or under the median divided by ``factor``.

    Only groups of more than ``more_than`` rows with a positive median are judged.  The
    comparison is exact: a median of two-decimal prices has at most three decimals.
    """
    medians = (grouped_median(listings, MARKET, "price_per_sqr", "district_median", more_than=more_than)
               .where("district_median > 0").select(group_key(MARKET).alias("market"), "district_median"))
    rows = listings.where("price_per_sqr is not null").join(medians, group_key(MARKET) == F.col("market"))
    times, middle = F.lit(Decimal(str(factor))), F.col("district_median").cast("decimal(14,3)")
    far = (F.col("price_per_sqr") > times * middle) | (F.col("price_per_sqr") * times < middle)
    return rows.where(far).select("listing_id", *MARKET, "price_usd", "price_per_sqr", "district_median",
                                  (F.col("price_per_sqr").cast("double") / F.col("district_median")).alias("ratio"))


def price_drivers(listings: DataFrame) -> DataFrame:
    """Least-squares fit of the logarithm of sale prices on floor area, floor, metro
    proximity, building type and region: one row per term with its coefficient and, but for
    intercept and area, its effect on the price in percent.

    Spark reduces the rows to sums per building type and region; only these, whose number
    follows the vocabulary and not the rows, reach the driver, where the normal equations
    are solved.  The smallest building type and region are the baselines.  A coefficient
    that the rows don't determine gets the value of the shortest solution.
    """
    measures = listings.where("listing_type = 'Sale' and total_area_m2 > 0 and floor is not null "
                              "and near_metro_mentioned is not null").select(
        "building_type", "region", F.lit(1.0).alias("intercept"),
        F.log(F.col("total_area_m2").cast("double")).alias("ln_area"), F.col("floor").cast("double").alias("floor"),
        F.col("near_metro_mentioned").cast("double").alias("metro"),
        F.log(F.col("price_usd").cast("double")).alias("ln_price")).dropna(subset=["building_type", "region"])
    names = ["intercept", "ln_area", "floor", "metro", "ln_price"]
    products = [F.sum(F.col(a) * F.col(b)) for a in names for b in names]
    cells = measures.groupBy("building_type", "region").agg(F.array(*products).alias("products")).collect()

    kinds, regions = sorted({c.building_type for c in cells})[1:], sorted({c.region for c in cells})[1:]
    terms = names[:4] + [f"building_type={k}" for k in kinds] + [f"region={r}" for r in regions]
    place = {("b", k): 4 + i for i, k in enumerate(kinds)} | {("r", r): 4 + len(kinds) + i for i, r in enumerate(regions)}
    gram, target = np.zeros((len(terms), len(terms))), np.zeros(len(terms))
    for cell in cells:
        sums = np.array(cell.products).reshape(5, 5)
        # A 0/1 term of this cell behaves like its intercept.
        flags = [place[k] for k in (("b", cell.building_type), ("r", cell.region)) if k in place]
        at, source = np.array([0, 1, 2, 3, *flags]), np.array([0, 1, 2, 3, *[0] * len(flags)])
        gram[np.ix_(at, at)] += sums[np.ix_(source, source)]
        target[at] += sums[source, 4]
    scale = np.sqrt(np.maximum(np.diag(gram), 1e-300))
    fitted = np.linalg.lstsq(gram / np.outer(scale, scale), target / scale, rcond=1e-13)[0] / scale
    rows = [(term, float(c), None if i < 2 else float(100 * np.expm1(c))) for i, (term, c) in enumerate(zip(terms, fitted))]
    return listings.sparkSession.createDataFrame(rows if cells else [], "term string, coefficient double, impact_pct double")
