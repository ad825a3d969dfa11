"""Table contracts: column names, order and Spark types of every warehouse table.

Spark's Parquet tables enforce neither keys nor NOT NULL, so each contract also names the
key and required columns that the quality checks verify before a table is published.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The 24 amenity and nearby flags, in the order the scrape feed delivers them.
FLAG_COLUMNS = [
    "amenity_air_conditioning", "amenity_balcony", "amenity_cable_tv", "amenity_internet",
    "amenity_kitchen", "amenity_refrigerator", "amenity_tv", "amenity_telephone",
    "amenity_washing_machine", "nearby_bus_stop", "nearby_cafe", "nearby_clinic",
    "nearby_entertainment", "nearby_green_area", "nearby_hospital", "nearby_kindergarten",
    "nearby_park", "nearby_parking", "nearby_playground", "nearby_restaurant",
    "nearby_school", "nearby_shops", "nearby_supermarket", "near_metro_mentioned",
]

# The 50 listing columns in feed order, with their declared types.  Text columns
# that carry a length limit are listed in TEXT_LENGTH_LIMITS.
LISTING_FIELDS: list[tuple[str, T.DataType]] = [
    ("listing_id", T.StringType()),
    ("price_usd", T.DecimalType(12, 2)),
    ("price_per_sqr", T.DecimalType(10, 2)),
    ("listing_type", T.StringType()),
    ("commission", T.BooleanType()),
    ("negotiable", T.BooleanType()),
    ("published_date", T.DateType()),
    ("date_scraped", T.DateType()),
    ("url", T.StringType()),
    ("description", T.StringType()),
    ("housing_type", T.StringType()),
    ("rooms", T.IntegerType()),
    ("total_area_m2", T.DecimalType(10, 2)),
    ("floor", T.IntegerType()),
    ("total_floors", T.IntegerType()),
    ("building_type", T.StringType()),
    ("layout", T.StringType()),
    ("build_year", T.IntegerType()),
    ("age", T.IntegerType()),
    ("ceiling_height", T.DecimalType(3, 2)),
    ("bathroom", T.StringType()),
    ("furnished", T.BooleanType()),
    ("renovation", T.StringType()),
    ("seller_type", T.StringType()),
    ("region", T.StringType()),
    ("district", T.StringType()),
] + [(name, T.BooleanType()) for name in FLAG_COLUMNS]

LISTING_COLUMNS = [name for name, _ in LISTING_FIELDS]
LISTING_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in LISTING_FIELDS])

# Declared maximum lengths of the two bounded text columns (varchar(4), varchar(15)).
TEXT_LENGTH_LIMITS = {"listing_type": 4, "housing_type": 15}

# The exact header line a landed feed file must carry.
FEED_HEADER = ",".join(LISTING_COLUMNS)

LOAD_STAMP_COLUMN = "dwh_created_date"
SILVER_COLUMNS = LISTING_COLUMNS + [LOAD_STAMP_COLUMN]

PROPERTY_KEYS = ["housing_type", "building_type", "layout", "bathroom", "furnished", "renovation"]
LOCATION_KEYS = ["region", "district"]

FACT_COLUMNS = [
    "listing_id", "property_dim_id", "location_dim_id", "rooms", "total_area_m2", "floor",
    "total_floors", "build_year", "age", "ceiling_height", "seller_type", "price_usd",
    "price_per_sqr", "listing_type", "negotiable", "commission", "date_scraped", "description",
]


_FIELD_TYPES = dict(LISTING_FIELDS)
FACT_SCHEMA = T.StructType([
    T.StructField(n, T.IntegerType() if n.endswith("_dim_id") else _FIELD_TYPES[n], True) for n in FACT_COLUMNS
])


def _satellite_flags() -> list[str]:
    flags = [f for f in FLAG_COLUMNS if f != "near_metro_mentioned"]
    at = flags.index("nearby_playground") + 1
    return flags[:at] + ["near_metro_mentioned"] + flags[at:]


# The satellite keeps the flags in feed order except that near_metro_mentioned
# follows nearby_playground.
SATELLITE_FLAGS = _satellite_flags()
SATELLITE_COLUMNS = ["listing_id"] + SATELLITE_FLAGS

REPORT_COLUMNS = (
    FACT_COLUMNS
    + [k for k in PROPERTY_KEYS]
    + LOCATION_KEYS
    + FLAG_COLUMNS
)


@dataclass(frozen=True)
class TableContract:
    """What a published table promises: its columns, key and required columns."""

    name: str
    columns: list[str]
    key: list[str] = field(default_factory=list)
    natural_key: list[str] = field(default_factory=list)
    required: list[str] = field(default_factory=list)


BRONZE = TableContract("bronze", LISTING_COLUMNS, key=["listing_id"], required=["price_usd"])
SILVER = TableContract("silver", SILVER_COLUMNS, key=["listing_id"], required=["price_usd"])
DIM_PROPERTY = TableContract(
    "dim_property", ["property_dim_id"] + PROPERTY_KEYS,
    key=["property_dim_id"], natural_key=PROPERTY_KEYS,
)
DIM_LOCATION = TableContract(
    "dim_location", ["location_dim_id"] + LOCATION_KEYS,
    key=["location_dim_id"], natural_key=LOCATION_KEYS,
)
FACT_LISTING = TableContract(
    "fact_listing", FACT_COLUMNS, key=["listing_id"],
    required=["price_usd", "property_dim_id", "location_dim_id"],
)
DIM_LISTING_ATTRIBUTES = TableContract(
    "dim_listing_attributes", SATELLITE_COLUMNS, key=["listing_id"],
)
GOLD_TABLES = [DIM_PROPERTY, DIM_LOCATION, FACT_LISTING, DIM_LISTING_ATTRIBUTES]
