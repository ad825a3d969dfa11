"""Location names that split one place into several dimension rows."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def normal_form(values: pd.Series) -> pd.Series:
    """Unicode NFC, lower case, trimmed, inner white space runs made one space."""
    return values.map(
        lambda v: None if v is None else " ".join(unicodedata.normalize("NFC", v).lower().split())
    )


def spelling_variants(listings: DataFrame, columns: tuple[str, ...] = ("region", "district")) -> DataFrame:
    """Per (column, normal form) with two or more distinct raw spellings: how many
    spellings and how many rows hold any of them.

    Raw values are counted first, so the Python normalization runs once per distinct
    spelling, never per row.
    """
    parts = []
    for column in columns:
        counts = (listings.where(F.col(column).isNotNull())
                  .groupBy(F.col(column).alias("raw")).agg(F.count(F.lit(1)).alias("n")))
        parts.append(counts.select(F.lit(column).alias("column_name"), "raw", "n"))
    raw = parts[0]
    for p in parts[1:]:
        raw = raw.unionByName(p)
    return (raw.withColumn("normal_form", normal_form("raw"))
            .groupBy("column_name", "normal_form")
            .agg(F.count(F.lit(1)).alias("spellings"), F.sum("n").alias("rows"))
            .where(F.col("spellings") >= 2))


def spelling_merges(listings: DataFrame) -> DataFrame:
    """Per normal form of a (region, district) pair that several location dimension rows
    share: how many rows a merge of the spellings would combine, and their listings.

    Namesake districts of different regions stay apart; null differs from empty text.
    """
    rows = listings.groupBy("region", "district").agg(F.count(F.lit(1)).alias("n"))
    return (rows.select(normal_form("region").alias("region"), normal_form("district").alias("district"), "n")
            .groupBy("region", "district")
            .agg(F.count(F.lit(1)).alias("dimension_rows"), F.sum("n").alias("listings"))
            .where("dimension_rows >= 2"))
