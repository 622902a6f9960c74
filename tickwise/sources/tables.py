"""Load the stored tables the jobs work on.

A folder holds one Parquet dataset per table: ``price_rows`` (raw vendor
lines, all values as text), ``listings`` (listing master, one row per
version), ``trading_calendar`` (every weekday of every venue) and
``corporate_actions`` (declared splits, one row per version).  Readers are lazy; Spark prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Path of a stored table inside a folder of Parquet datasets."""
    return posixpath.join(folder.rstrip("/"), f"{name}.parquet")


def load_price_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw price lines: source_file, line_no, received_at, exchange and text values."""
    return spark.read.parquet(table_path(folder, "price_rows"))


def load_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Listing master with every stored version of each listing."""
    return spark.read.parquet(table_path(folder, "listings"))


def load_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Trading calendar: one row per venue and weekday."""
    return spark.read.parquet(table_path(folder, "trading_calendar"))


def load_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Declared splits and reverse splits with every stored version."""
    return spark.read.parquet(table_path(folder, "corporate_actions"))
