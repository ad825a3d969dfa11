"""Row filters and value fixes applied on the way from bronze to silver."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_positive(df: DataFrame, column: str = "price_usd") -> DataFrame:
    """Keep rows whose ``column`` is greater than zero; zero, negative and null drop."""
    return df.where(F.col(column) > 0)


def recode_values(df: DataFrame, column: str, mapping: dict[str, str]) -> DataFrame:
    """Replace exact (case-sensitive, untrimmed) values of ``column``; others, null
    included, pass unchanged.  Column order is kept."""
    expr = None
    for old, new in mapping.items():
        expr = (F.when(F.col(column) == old, F.lit(new)) if expr is None
                else expr.when(F.col(column) == old, F.lit(new)))
    if expr is None:
        return df
    return df.withColumn(column, expr.otherwise(F.col(column)))


# The one spelling fix the silver layer applies to layout.
LAYOUT_FIXES = {"adjacent_seperated": "adjacent_separated"}


def recode_layout(df: DataFrame, column: str = "layout") -> DataFrame:
    """Correct the misspelled layout value."""
    return recode_values(df, column, LAYOUT_FIXES)


def stamp_load_time(df: DataFrame, column: str = "dwh_created_date",
                    at: dt.datetime | None = None) -> DataFrame:
    """Append ``column`` holding one load timestamp for every row.

    With ``at`` the stamp is that instant; without it the query's start time, which
    Spark fixes once per query, so every row of the load shares it.
    """
    value = F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()
    return df.withColumn(column, value)
