"""Refreshing published tables: equal to a full run, with untouched partitions left alone."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, rows_of_spark, table_folder
from tickwise import jobs
from tickwise.plans import publish as pub
from tickwise.plans import refresh
from tickwise.plans.daily_job import run_daily_price_job


def _tables(spark, database):
    return {t.name: rows_of_spark(spark.table(pub.qualified(database, t.name))) for t in pub.RESULT_TABLES}


def _files(root):
    """Modification time of every data file by its partition folder and name."""
    found = {}
    for folder, _, names in os.walk(root):
        for name in names:
            if name.endswith(".parquet"):
                path = os.path.join(folder, name)
                found[os.path.relpath(path, root)] = os.stat(path).st_mtime_ns
    return found


def _partition_counts(table, rows):
    names = [c for c, _ in table.partition_columns]
    return Counter("/".join(f"{n}={v}" for n, v in zip(names, r[-len(names):])) for r in rows)


def test_refresh_equals_a_full_run_and_spares_unchanged_partitions(spark, tmp_path):
    # a few tickers in one year keep the number of day folders small; the last ticker arrives later
    # and leaves again, and its initial, made up for the test, is one that folder names escape
    lines = jobs.price_lines(spark, table_folder("sf0.001"))
    clean = jobs.cleaned(spark, table_folder("sf0.001")).where("year(date) = 2019")
    names = [r[0] for r in clean.groupBy("ticker").count().orderBy(F.desc("count"), "ticker").limit(3).collect()]
    few = lines.where(F.col("ticker").isin(names) & F.col("date").contains("2019"))
    late = few.where(F.col("ticker") == names[0]).withColumn("ticker", F.lit("^LATE"))
    late = late.where(F.col("date").rlike("^0?[23]/"))
    few, more = few.cache(), few.unionByName(late).cache()
    root, database = str(tmp_path / "kept"), "refresh_kept"
    run_daily_price_job(spark, few, root, database)
    run_daily_price_job(spark, more, str(tmp_path / "full"), "refresh_full")
    old, full = _tables(spark, database), _tables(spark, "refresh_full")
    for target, before, after in ((more, old, full), (few, full, old)):
        files = _files(root)
        changes = refresh.refresh_result_tables(spark, target, root, database).collect()
        now, left = _tables(spark, database), _files(root)
        for table in pub.RESULT_TABLES:
            assert_same_rows(now[table.name], after[table.name])
            told = {r.partition.replace("%5E", "^"): r for r in changes if r.table_name == table.name}
            counts = _partition_counts(table, after[table.name])
            assert told.keys() == counts.keys() | _partition_counts(table, before[table.name]).keys()
            assert all(r.row_count == counts[p] for p, r in told.items())
            listed = {r.partition for r in pub.list_partitions(spark, database, table).collect()}
            assert listed == {r.partition for r in told.values() if r.row_count}
            for row in told.values():
                here = os.path.join(table.name, row.partition) + os.sep
                was, is_now = ({k: v for k, v in f.items() if k.startswith(here)} for f in (files, left))
                assert (was != is_now) == row.changed, row
        assert {r.changed for r in changes} == {True, False}
        assert any(r.row_count == 0 for r in changes) == (target is few)


def test_partitions_are_compared_row_by_row_with_repeats(spark):
    day = [dt.date(2024, 1, n) for n in range(1, 9)]
    noise = 1e-12  # less than counts as a difference
    before = [(0, "A", 1.0), (1, "A", 1.0), (1, "A", 1.0), (2, "A", 1.0), (3, "A", None), (4, "A", 2.0), (4, "A", 3.0), (5, "A", 1.0)]
    after = [(0, "A", 1.0 + noise), (1, "A", 1.0), (2, "A", 1.1), (3, "A", None), (4, "A", 3.0), (4, "A", 2.0 - noise), (6, "A", None)]

    def table(rows):
        schema = "ticker string, date date, period_return double"
        return pub.with_date_parts(spark.createDataFrame([(t, day[d], v) for d, t, v in rows], schema))

    found = refresh.compare_partitions(table(before), table(after), pub.PERIOD_RETURN)
    told = {r["day"]: (r["row_count"], r["changed"]) for r in found.collect()}
    assert told == {1: (1, False), 2: (1, True), 3: (1, True), 4: (1, False), 5: (2, False), 6: (0, True), 7: (1, True)}
    changes = refresh.find_changes(table(before), table(after), pub.PERIOD_RETURN)
    assert sorted(changes.select(found.columns).collect()) == sorted(found.collect())
    # rows are compared only where the sums differ: not on day 4, which is the same to the last bit
    sums = refresh.compare_checksums(table(before), table(after), pub.PERIOD_RETURN).collect()
    assert {r["day"] for r in sums if not r["unlike"]} == {4}
    # both tables are counted together, so that no join has to move them again
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_checksums_tell_which_value_is_null(spark):
    def table(*values):
        return pub.with_ticker_initial(spark.createDataFrame([("A", *values)], "ticker string, daily_std double, annualized_std double"))

    sums = refresh.compare_checksums(table(1.0, None), table(None, 1.0), pub.VOLATILITY)
    assert [r["unlike"] for r in sums.collect()] == [True]
