"""Publish result DataFrames as partitioned Parquet tables in the catalog.

Publishing replaces a dataset in full: the writer's partition overwrite
mode is pinned to ``static`` so a session set to ``dynamic`` cannot leave
folders of an earlier run behind.  Tables are external tables over the
folders, created only when absent; a sync then makes the catalog's
partitions equal to the folders present (new ones added, missing ones
dropped), so partition filters prune files when the tables are queried.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ResultTable:
    """Name and layout of one published table."""

    name: str
    data_columns: tuple[tuple[str, str], ...]
    partition_columns: tuple[tuple[str, str], ...]
    row_key: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [c for c, _ in self.data_columns + self.partition_columns]

    def ddl_columns(self) -> str:
        return ", ".join(f"`{c}` {t}" for c, t in self.data_columns + self.partition_columns)


AVERAGE_DAILY_RETURN = ResultTable(
    "average_daily_return", (("date", "DATE"), ("average_return", "DOUBLE")), (("year", "INT"),), ("date",)
)
AVERAGE_TRADED_VALUE = ResultTable(
    "average_traded_value", (("ticker", "STRING"), ("average_traded_value", "DOUBLE")), (("ticker_initial", "STRING"),), ("ticker",)
)
VOLATILITY = ResultTable(
    "volatility",
    (("ticker", "STRING"), ("daily_std", "DOUBLE"), ("annualized_std", "DOUBLE")),
    (("ticker_initial", "STRING"),),
    ("ticker",),
)
PERIOD_RETURN = ResultTable(
    "period_return",
    (("ticker", "STRING"), ("date", "DATE"), ("period_return", "DOUBLE")),
    (("year", "INT"), ("month", "INT"), ("day", "INT")),
    ("ticker", "date"),
)
#: Tables of the split-adjusted history, which its own job publishes.
PRICE_HISTORY = ResultTable(
    "adjusted_price_history",
    (
        ("listing_id", "BIGINT"), ("date", "DATE"), ("close", "DOUBLE"), ("volume", "DOUBLE"),
        ("split_factor", "DOUBLE"), ("adjusted_close", "DOUBLE"), ("adjusted_volume", "DOUBLE"),
    ),
    (("exchange", "STRING"),),
    ("listing_id", "date"),
)
LINES_SET_ASIDE = ResultTable(
    "price_lines_set_aside",
    (
        ("source_file", "STRING"), ("line_no", "BIGINT"), ("exchange", "STRING"), ("ticker", "STRING"),
        ("date", "DATE"), ("close", "DOUBLE"), ("volume", "DOUBLE"),
    ),
    (("reason", "STRING"),),
    ("source_file", "line_no"),
)
#: Every value a ticker and date ever had, with the time in which it was valid.
PRICE_VERSIONS = ResultTable(
    "price_versions",
    (
        ("ticker", "STRING"), ("date", "DATE"), ("close", "DOUBLE"), ("volume", "DOUBLE"),
        ("known_from", "TIMESTAMP"), ("known_until", "TIMESTAMP"),
    ),
    (("year", "INT"),),
    ("ticker", "date", "known_from"),
)
#: Summaries of daily returns from which quantiles of longer periods are answered.
RETURN_SUMMARIES = ResultTable(
    "return_summaries",
    (("month", "DATE"), ("returns", "BIGINT"), ("first_date", "DATE"), ("sketch", "BINARY")),
    (("year", "INT"),),
    ("month",),
)
RESULT_TABLES = (AVERAGE_DAILY_RETURN, AVERAGE_TRADED_VALUE, VOLATILITY, PERIOD_RETURN)


def with_year(df: DataFrame) -> DataFrame:
    return df.withColumn("year", F.year("date"))


def with_ticker_initial(df: DataFrame) -> DataFrame:
    """First character of the ticker, kept as text (ticker 004417 gives '0')."""
    return df.withColumn("ticker_initial", F.substring("ticker", 1, 1))


def with_date_parts(df: DataFrame) -> DataFrame:
    return df.withColumns({"year": F.year("date"), "month": F.month("date"), "day": F.dayofmonth("date")})


def write_partitioned(df: DataFrame, path: str, table: ResultTable, only_present: bool = False) -> None:
    """Overwrite ``path`` with ``df`` partitioned by the table's keys.

    The dataset is replaced in full, or with ``only_present`` just the partitions that ``df`` has rows of.

    Rows are range-partitioned on the partition keys followed by the row
    key, so every task holds a balanced, contiguous run of folders: a folder
    gets files from few tasks, and a heavy folder value is split between
    tasks instead of landing in one.  A row id ends the range key, so even
    many copies of one row are split between tasks.  The task count is the
    session's shuffle partition count, which the cluster sizes for its data.
    """
    parts = [c for c, _ in table.partition_columns]
    order = parts + [c for c in table.row_key if c not in parts]
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    out = df.select(*table.columns, F.monotonically_increasing_id().alias("_row_id"))
    out = out.repartitionByRange(tasks, *order, "_row_id").drop("_row_id")
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if only_present else "static")
        .partitionBy(*parts)
        .parquet(path)
    )


def qualified(database: str, name: str) -> str:
    return f"`{database}`.`{name}`"


def register_table(spark: SparkSession, database: str, table: ResultTable, path: str) -> None:
    """Create the database and an external partitioned table over ``path`` if absent.

    Partition columns are declared, so a ticker initial such as '0' stays
    text.  An existing table pointing elsewhere is re-pointed at ``path``.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    name = qualified(database, table.name)
    parts = ", ".join(f"`{c}`" for c, _ in table.partition_columns)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({table.ddl_columns()}) USING parquet "
        f"PARTITIONED BY ({parts}) LOCATION '{path}'"
    )
    location = _table_location(spark, name)
    if location is not None and location.rstrip("/") != _qualify_path(spark, path).rstrip("/"):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")


def _qualify_path(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme and host of the file system it lies on."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.makeQualified(hpath).toString()


def _table_location(spark: SparkSession, name: str) -> str | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(F.col("col_name") == "Location").collect()
    return rows[0]["data_type"] if rows else None


def sync_partitions(spark: SparkSession, database: str, table: ResultTable) -> None:
    """Make the catalog's partitions equal to the partition folders present."""
    spark.sql(f"MSCK REPAIR TABLE {qualified(database, table.name)} SYNC PARTITIONS")


def publish(spark: SparkSession, df: DataFrame, root: str, database: str, table: ResultTable) -> DataFrame:
    """Write, register and sync one result table; return it read back from the catalog."""
    path = posixpath.join(root, table.name)
    write_partitioned(df, path, table)
    register_table(spark, database, table, path)
    sync_partitions(spark, database, table)
    spark.catalog.refreshTable(f"{database}.{table.name}")
    return spark.table(qualified(database, table.name))


def list_partitions(spark: SparkSession, database: str, table: ResultTable) -> DataFrame:
    """The catalog's partitions of a table as (table_name, partition)."""
    return spark.sql(f"SHOW PARTITIONS {qualified(database, table.name)}").select(
        F.lit(table.name).alias("table_name"), F.col("partition")
    )


def describe_layout(spark: SparkSession, database: str, table: ResultTable) -> tuple[list[str], list[str]]:
    """Data and partition columns of a registered table, in table order."""
    cols = spark.catalog.listColumns(f"{database}.{table.name}")
    data = [c.name for c in cols if not c.isPartition]
    parts = [c.name for c in cols if c.isPartition]
    return data, parts
