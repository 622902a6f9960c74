"""Past versions of prices, and what could be known of returns on the evening itself."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql, assert_same_rows, rows_of_spark, table_folder
from tickwise import jobs, jobs_sql
from tickwise.operators import returns, series, versions
from tickwise.plans import keyed_table


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_versions_match_sql(spark, scale):
    folder = table_folder(scale)
    assert_matches_sql(jobs.price_history_as_known(spark, folder), folder, jobs_sql.PRICE_HISTORY_AS_KNOWN)


def test_table_at_a_moment_is_the_merge_of_what_had_arrived(spark):
    folder = table_folder("sf0.001")
    lines, stored = jobs.price_lines(spark, folder), jobs.price_history_as_known(spark, folder).cache()
    for text in ("2012-03-01 17:30:00", "2019-08-15 00:00:00"):
        moment = dt.datetime.fromisoformat(text)
        arrived = keyed_table.accepted_versions(lines.where(F.col("received_at") <= F.lit(moment)))
        expected = keyed_table.winners(arrived).select("ticker", "date", "close", "volume")
        found = rows_of_spark(versions.prices_as_known(stored, moment))
        assert found
        assert_same_rows(found, rows_of_spark(expected))


def test_first_returns_equal_a_full_run_over_the_evening_s_table(spark):
    # made-up deliveries: restatements, late lines, a close that is taken back, a gap and a zero
    rows = []

    def deliver(ticker, day, close, received, hour=20):
        rows.append((ticker, dt.date(2024, 3, day), close, 1.0, dt.datetime(2024, 3, received, hour), f"f{len(rows)}", 1))

    for day in range(1, 12):
        deliver("A", day, 10.0 + day * day % 7, day)
        deliver("B", day, None if day in (3, 4, 5) else 20.0 - day, day if day != 7 else 9)
        deliver("C", day, 0.0 if day == 2 else 5.0 + day % 3, day, 23 if day % 2 else 0)
    deliver("A", 4, None, 6)
    deliver("A", 4, 99.0, 8)
    deliver("B", 2, 70.0, 4)
    deliver("B", 10, 3.0, 11, 0)
    schema = "ticker string, date date, close double, volume double, received_at timestamp, source_file string, line_no bigint"
    stored = versions.price_versions(spark.createDataFrame(rows, schema)).cache()
    found = {r["date"]: tuple(r)[1:] for r in versions.average_return_revisions(stored).collect()}
    assert len(found) == 11

    def on(day, moment):
        table = versions.prices_as_known(stored, moment)
        own = returns.daily_return(series.fill_close(table)).where(F.col("date") == F.lit(day))
        return tuple(own.agg(F.count("daily_return"), F.avg("daily_return")).first())

    for day in (dt.date(2024, 3, d) for d in (1, 3, 5, 7, 8, 10, 11)):
        evening = dt.datetime.combine(day, dt.time(23, 59, 59, 999999))
        assert found[day] == pytest.approx((*on(day, evening), *on(day, dt.datetime(2030, 1, 1))), nan_ok=True)


def test_revisions_fill_today_s_prices_once(spark, tmp_path):
    rows = [("A", dt.date(2024, 3, day), 10.0 + day, 1.0, dt.datetime(2024, 3, day, 20), None) for day in (1, 4, 5)]
    schema = "ticker string, date date, close double, volume double, known_from timestamp, known_until timestamp"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "versions"))
    found = versions.average_return_revisions(spark.read.parquet(str(tmp_path / "versions")))
    assert sorted(r["final_tickers"] for r in found.collect()) == [0, 1, 1]
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    # one read for the returns of the evening, one for the fill, whose second branch reuses the first one's shuffle
    assert plan.count("FileScan") == 2
