"""Bring the published result tables up to date, rewriting only partitions that change.

A late or restated line can change its own date, later dates and all statistics
of its ticker.  Which partitions that touches is found by comparing the new
results with the published ones, row by row and repeats counted; only those
partitions are then written.  Partitions whose checksums agree are known to be
equal, so few rows have to move for the comparison.  Files of all other partitions stay as they are, so
readers, caches and copies of them stay valid.
"""

from __future__ import annotations

import posixpath
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tickwise.operators.validation import utc_day
from tickwise.plans import publish as pub
from tickwise.plans.daily_job import per_row_measures, result_frames
from tickwise.plans.locations import saved

TOLERANCE = 1e-9
#: Characters that partition folders spell as % and two hexadecimal digits.
ESCAPED = r"""[\x01-\x1F\x7F"#%'*/:=?\\{\[\]^]"""


def split_by_latest_month(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lines received before the latest calendar month (UTC) of ``received_at``, and those received in it."""
    month = F.trunc(utc_day("received_at"), "month")
    latest = lines.agg(F.max(month)).first()[0]
    return lines.where(month < F.lit(latest)), lines.where(month == F.lit(latest))


def partition_path(table: pub.ResultTable) -> Column:
    """The partition of a row as its folders are named, such as ``year=2024/month=5/day=17``."""

    def folder(name: str, kind: str) -> Column:
        text = F.col(name).cast("string")
        if kind == "STRING":  # a ticker's first character
            text = F.when(text.rlike(ESCAPED), F.concat(F.lit("%"), F.lpad(F.hex(F.ascii(text)), 2, "0"))).otherwise(text)
        return F.concat(F.lit(f"{name}="), F.coalesce(text, F.lit("__HIVE_DEFAULT_PARTITION__")))

    return F.concat_ws("/", *(folder(name, kind) for name, kind in table.partition_columns))


def _close(a: Column, b: Column) -> Column:
    near = F.abs(a - b) < TOLERANCE * F.greatest(F.lit(1.0), F.abs(a), F.abs(b))
    return F.coalesce(a.eqNullSafe(b) | near, F.lit(False))


def compare_partitions(before: DataFrame, after: DataFrame, table: pub.ResultTable) -> DataFrame:
    """Every partition with rows before or after: its columns, partition, row_count after and changed.

    Equal rows of both sides are counted together, so many copies of one row
    travel as one and most rows are done with after one shuffle.  Only rows that
    one side has more often are then matched, those of a key in the order of
    their values.
    """
    parts = [c for c, _ in table.partition_columns]
    key = parts + [c for c in table.row_key if c not in parts]
    values = [c for c, _ in table.data_columns if c not in key]

    def side(df: DataFrame, added: int) -> DataFrame:
        return df.select(*key, *values, F.lit(added).alias("added"))

    counted = side(before, 0).unionAll(side(after, 1)).groupBy(*key, *values)
    counted = counted.agg(F.sum("added").alias("now"), F.sum(1 - F.col("added")).alias("was"))
    place = F.row_number().over(Window.partitionBy(*key, F.col("missing") > 0).orderBy(*values))
    unequal = counted.withColumn("missing", F.col("was") - F.col("now")).where("missing != 0").withColumn("place", place)
    row = F.struct(F.abs("missing").alias("copies"), *values)
    pairs = unequal.groupBy(*key, "place").agg(
        F.max(F.when(F.col("missing") > 0, row)).alias("old"), F.max(F.when(F.col("missing") < 0, row)).alias("new")
    )
    same = [F.col("old.copies").eqNullSafe(F.col("new.copies"))]
    same += [_close(F.col(f"old.{v}"), F.col(f"new.{v}")) for v in values]
    differs = pairs.select(*parts, F.lit(0).cast("bigint").alias("now"), (~reduce(Column.__and__, same)).alias("differs"))
    # a count is never missing itself, but asking for it lets both uses of the counts share one shuffle
    rows = counted.select(*parts, "now", F.isnull("was").alias("differs")).unionAll(differs)
    found = rows.groupBy(*parts).agg(F.sum("now").alias("row_count"), F.max("differs").alias("changed"))
    return found.withColumn("partition", partition_path(table))


def compare_checksums(before: DataFrame, after: DataFrame, table: pub.ResultTable) -> DataFrame:
    """Every partition with rows before or after: its columns, row_count after and whether its checksums are unlike.

    Each task adds up the hashes of its rows, so only sums are shuffled.  The order of rows does not matter and
    repeats count.
    """
    parts = [c for c, _ in table.partition_columns]
    values = [c for c, _ in table.data_columns]
    # hashes skip nulls, so which values are null is hashed too
    row_hash = F.xxhash64(*values, *(F.isnull(c) for c in values))

    def side(df: DataFrame, sign: int) -> DataFrame:
        hashed = df.select(*parts, row_hash.alias("h"))
        halves = (F.col("h").bitwiseAND(0xFFFFFFFF) * sign, F.shiftrightunsigned("h", 32) * sign)  # their sums cannot overflow
        return hashed.select(*parts, F.lit(sign).alias("sign"), *(h.alias(n) for h, n in zip(halves, ("low", "high"))))

    sums = side(before, -1).unionAll(side(after, 1)).groupBy(*parts)
    sums = sums.agg(*(F.sum(c).alias(c) for c in ("sign", "low", "high")), F.count_if(F.col("sign") > 0).alias("row_count"))
    return sums.select(*parts, "row_count", F.expr("sign != 0 or low != 0 or high != 0").alias("unlike"))


def in_partitions(rows: DataFrame, wanted: DataFrame, table: pub.ResultTable) -> DataFrame:
    """The rows that lie in one of the ``wanted`` partitions."""
    parts = [c for c, _ in table.partition_columns]
    wanted = wanted.select(*(F.col(c).alias(f"wanted_{c}") for c in parts))
    return rows.join(wanted, reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"wanted_{c}")) for c in parts)), "left_semi")


def find_changes(before: DataFrame, after: DataFrame, table: pub.ResultTable) -> DataFrame:
    """What compare_partitions returns, with rows compared only where checksums are unlike."""
    sums = saved(compare_checksums(before, after, table), "partition-checksums")
    unlike = sums.where("unlike")
    compared = compare_partitions(in_partitions(before, unlike, table), in_partitions(after, unlike, table), table)
    equal = sums.where("not unlike").withColumn("changed", F.lit(False)).withColumn("partition", partition_path(table))
    return compared.unionByName(equal.drop("unlike"))


def _empty_partition(spark: SparkSession, name: str, table: pub.ResultTable, values: dict) -> None:
    """Overwrite one partition with no rows and drop it from the catalog."""

    def literal(value) -> str:
        if value is None:
            return "NULL"
        return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"

    spec = ", ".join(f"`{c}` = {literal(values[c])}" for c, _ in table.partition_columns)
    nothing = ", ".join(f"CAST(NULL AS {kind})" for _, kind in table.data_columns)
    spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({spec}) SELECT {nothing} WHERE false")
    spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION ({spec})")


def refresh_table(spark: SparkSession, frame: DataFrame, root: str, database: str, table: pub.ResultTable) -> DataFrame:
    """Make one published table equal to ``frame``; return table_name, partition, row_count and changed."""
    name, parts = pub.qualified(database, table.name), [c for c, _ in table.partition_columns]
    found = saved(find_changes(spark.table(name), frame, table), "partition-changes")
    changed = in_partitions(frame, found.where("changed and row_count > 0"), table)
    pub.write_partitioned(changed, posixpath.join(root, table.name), table, only_present=True)
    for gone in found.where("row_count = 0").select(*parts).toLocalIterator():
        _empty_partition(spark, name, table, gone.asDict())
    pub.sync_partitions(spark, database, table)
    spark.catalog.refreshTable(f"{database}.{table.name}")
    return found.select(F.lit(table.name).alias("table_name"), "partition", "row_count", "changed")


def refresh_result_tables(spark: SparkSession, lines: DataFrame, root: str, database: str) -> DataFrame:
    """Bring the four tables published below ``root`` up to date with all of ``lines``; what changed, by partition."""
    frames = result_frames(saved(per_row_measures(lines), "row-measures"))
    for table in pub.RESULT_TABLES:
        if table is not pub.PERIOD_RETURN:  # statistics of all rows, which each use would compute anew
            frames[table.name] = saved(frames[table.name], f"new-{table.name}")
    changes = [refresh_table(spark, frames[t.name], root, database, t) for t in pub.RESULT_TABLES]
    return reduce(DataFrame.unionByName, changes)
