"""Reading the warehouse's input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``data_dir``; filters and column choices made
    later are pushed into the scan by Spark."""
    return spark.read.parquet(table_path(data_dir, name))


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed listing snapshot, as the bronze layer holds it."""
    return read_table(spark, data_dir, "listings")


def read_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw feed lines: file_id, line_no and the 50 listing fields as text."""
    return read_table(spark, data_dir, "feed_rows")


def read_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of landed feed files."""
    return read_table(spark, data_dir, "feed_files")
