"""Weekly index of asking prices that follows the same listings over time.

The log price of a listing in a week is explained as a term of the listing plus a term of
the week, by least squares.  Within a listing only the differences between its weeks tell
about the market, so its own term can be taken out listing by listing.  What remains is one
small system of equations per region with a row per week.  Tasks add up their listings'
shares of it, so neither a busy region nor a long list of listings meets in one place.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from medallion_spark.plans.scrapes import week_of

_SUMS = pa.schema({"region": pa.string(), "week": pa.int32(), "other": pa.int32(), "weight": pa.float64(),
                   "moved": pa.float64(), "listings": pa.int64()})


def listing_weeks(sightings: DataFrame) -> DataFrame:
    """``region``, ``listing_id`` and ``weeks``: the week (days since 1970) and log price of
    the latest sighting in each week with a positive sale price."""
    latest = F.max_by("price_usd", F.struct("scraped_on", "seen_at", "sighting_id")).cast("double")
    # Dealt by listing once, for both steps.
    return (sightings.where("listing_type = 'Sale' and price_usd > 0").repartition("region", "listing_id")
            .groupBy("region", "listing_id", F.unix_date(week_of(F.col("scraped_on"))).alias("week"))
            .agg(F.ln(latest).alias("log_price"))
            .groupBy("region", "listing_id").agg(F.collect_list(F.struct("week", "log_price")).alias("weeks")))


def _equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The task's share of each region's equations: ``weight`` for two weeks, and where they are
    the same, how far prices ``moved`` from their listings' means and how many there are."""
    sums = defaultdict(lambda: np.zeros(3))
    for batch in batches:
        regions = batch.column("region").dictionary_encode()
        lists = batch.column("weeks")
        owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        days, place = np.unique(lists.flatten().field("week").to_numpy(), return_inverse=True)
        seen, logs = np.zeros((2, len(lists), len(days)))
        seen[owner, place] = 1
        logs[owner, place] = lists.flatten().field("log_price").to_numpy()
        share = seen / seen.sum(axis=1, keepdims=True)
        moved = logs - seen * (logs * share).sum(axis=1, keepdims=True)
        for code, region in enumerate(regions.dictionary.to_pylist()):
            rows = regions.indices.to_numpy() == code
            weights = np.diag(seen[rows].sum(axis=0)) - seen[rows].T @ share[rows]
            for a, b in zip(*np.nonzero(seen[rows].T @ seen[rows])):
                own = (moved[rows, a].sum(), seen[rows, a].sum()) if a == b else (0, 0)
                sums[region, days[a], days[b]] += (weights[a, b], *own)
    rows = [{"region": region, "week": int(week), "other": int(other), "weight": weight, "moved": moved, "listings": int(n)}
            for (region, week, other), (weight, moved, n) in sums.items()]
    yield pa.RecordBatch.from_pylist(rows, _SUMS)


def _solve(sums: pd.DataFrame) -> pd.DataFrame:
    """Week terms of one region relative to its first week, for the weeks linked to that."""
    own = sums[sums.week == sums.other].sort_values("week")
    weights = sums.pivot(index="week", columns="other", values="weight")
    linked, weights = weights.notna().to_numpy(), weights.fillna(0.0).to_numpy()
    reached = np.arange(len(own)) == 0
    while (more := linked[reached].any(axis=0)).sum() > reached.sum():
        reached = more
    terms = np.where(reached, 0.0, np.nan)
    later = np.flatnonzero(reached)[1:]
    terms[later] = np.linalg.solve(weights[np.ix_(later, later)], own.moved.to_numpy()[later])
    index = [None if np.isnan(t) else 100 * np.exp(t) for t in terms]
    return pd.DataFrame({"region": own.region, "week": own.week, "listings": own.listings,
                         "price_index": pd.array(index, "Float64")})


def asking_price_index(sightings: DataFrame) -> DataFrame:
    """Per region and week with a sale price: how many ``listings`` have one and
    ``price_index``, 100 in the region's first week.

    The index is null for a week that no chain of weeks with common listings links to the
    first.  Repeated sightings change nothing.
    """
    sums = listing_weeks(sightings).select("region", "weeks").mapInArrow(_equations, from_arrow_schema(_SUMS))
    totals = sums.groupBy("region", "week", "other").agg(*[F.sum(c).alias(c) for c in ("weight", "moved", "listings")])
    solved = totals.groupBy("region").applyInPandas(_solve, "region string, week int, listings bigint, price_index double")
    return solved.select("region", F.date_from_unix_date("week").alias("week_start"), "listings", "price_index")
