"""Bronze to silver to gold for apartment listings."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medallion_spark import contracts as C
from medallion_spark.operators.cleaning import keep_positive, recode_layout, stamp_load_time
from medallion_spark.operators.star import build_dimension, build_fact, build_satellite


def clean_listings(bronze: DataFrame) -> DataFrame:
    """The silver rules without the load stamp: drop non-positive prices and fix the
    misspelled layout.  No deduplication, trimming or imputation; no shuffle."""
    return recode_layout(keep_positive(bronze.select(*C.LISTING_COLUMNS), "price_usd"))


def build_silver(bronze: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Silver listings: the 50 bronze columns cleaned, then ``dwh_created_date``."""
    return stamp_load_time(clean_listings(bronze), C.LOAD_STAMP_COLUMN, loaded_at).select(*C.SILVER_COLUMNS)


@dataclass
class Gold:
    """The four star-schema tables of one load."""

    dim_property: DataFrame
    dim_location: DataFrame
    fact_listing: DataFrame
    dim_listing_attributes: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_property": self.dim_property,
            "dim_location": self.dim_location,
            "fact_listing": self.fact_listing,
            "dim_listing_attributes": self.dim_listing_attributes,
        }


def build_dim_property(silver: DataFrame) -> DataFrame:
    return build_dimension(silver, C.PROPERTY_KEYS, "property_dim_id")


def build_dim_location(silver: DataFrame) -> DataFrame:
    return build_dimension(silver, C.LOCATION_KEYS, "location_dim_id")


def build_gold(silver: DataFrame, dim_property: DataFrame | None = None,
               dim_location: DataFrame | None = None) -> Gold:
    """Build both dimensions, the fact (keys looked up NULL-safely against those same
    dimensions) and the flag satellite, all lazily.

    The lookups leave the join strategy to adaptive execution: a dimension whose
    materialized size is below the broadcast threshold is broadcast, a larger one is
    joined by shuffling, with skewed keys split.  Pass dimensions read back from storage
    to reuse them and their size statistics."""
    prop = dim_property if dim_property is not None else build_dim_property(silver)
    loc = dim_location if dim_location is not None else build_dim_location(silver)
    fact = build_fact(
        silver,
        [(prop, C.PROPERTY_KEYS, "property_dim_id", None),
         (loc, C.LOCATION_KEYS, "location_dim_id", None)],
        C.FACT_COLUMNS,
    )
    satellite = build_satellite(silver, "listing_id", C.SATELLITE_FLAGS)
    return Gold(prop, loc, fact, satellite)


def sale_rows(fact: DataFrame, listing_type: str = "Sale") -> DataFrame:
    """Fact rows of one listing type, compared exactly ('sale' and null are other types)."""
    return fact.where(F.col("listing_type") == listing_type)
