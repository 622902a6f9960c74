"""A price table keyed by (ticker, date), kept current by upserts.

Upserts append the accepted lines of a delivery as plain Parquet; reading picks
the winner of each key, the line with the latest (received_at, source_file,
line_no).  The winner is the maximum of a struct led by those fields, so files
applied in any order, in parts or twice give the same table.  An upsert that
stops halfway leaves some lines of its delivery; repeating it completes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators.cleaning import clean_prices
from tickwise.plans.locations import path_exists

TABLE_SCHEMA = (
    "ticker string, date date, close double, volume double, received_at timestamp, source_file string, line_no bigint"
)
TABLE_COLUMNS = ("ticker", "date", "close", "volume", "received_at", "source_file", "line_no")


def accepted_versions(lines: DataFrame) -> DataFrame:
    """Accepted lines as candidate versions of their (ticker, date) key."""
    clean = clean_prices(lines, keep=("source_file", "line_no", "received_at"))
    return clean.select(*TABLE_COLUMNS)


def winners(versions: DataFrame) -> DataFrame:
    """One row per (ticker, date): the latest delivered version.

    Partial maxima are taken map-side, so repeated keys collapse before the
    shuffle.
    """
    latest = F.max(F.struct("received_at", "source_file", "line_no", "close", "volume")).alias("_w")
    best = versions.groupBy("ticker", "date").agg(latest)
    return best.select("ticker", "date", *(F.col("_w")[c].alias(c) for c in TABLE_COLUMNS[2:]))


def _stored(spark: SparkSession, path: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], TABLE_SCHEMA)
    return spark.read.schema(TABLE_SCHEMA).parquet(path)


def upsert_prices(spark: SparkSession, path: str, lines: DataFrame) -> None:
    """Upsert the accepted lines of ``lines`` into the keyed table at ``path``, without reading the table."""
    winners(accepted_versions(lines)).write.mode("append").parquet(path)


def upsert_changed_prices(spark: SparkSession, path: str, lines: DataFrame) -> None:
    """The same, but store only lines that the table lacks.

    For deliveries that mostly repeat what is stored: reading the table once
    keeps it from growing with every repeat.
    """
    new = winners(accepted_versions(lines))
    same = [new[c].eqNullSafe(F.col(f"stored.{c}")) for c in TABLE_COLUMNS[2:]]
    keys = [new[c] == F.col(f"stored.{c}") for c in TABLE_COLUMNS[:2]]
    new.join(_stored(spark, path).alias("stored"), keys + same, "left_anti").write.mode("append").parquet(path)


def read_keyed_prices(spark: SparkSession, path: str) -> DataFrame:
    """The keyed table: the winner among all stored lines of each key."""
    return winners(_stored(spark, path))
