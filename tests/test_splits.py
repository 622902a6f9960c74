"""Split-adjusted prices and the reports built on them, against SQL over the stored tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_matches_sql, table_folder
from tickwise import jobs, jobs_sql
from tickwise.operators.splits import clean_ticker
from tickwise.plans.locations import database_for

JOBS = (
    "ticker_repairs", "adjusted_daily_return", "adjusted_price_history", "exchange_index", "split_reconciliation", "momentum_backtest"
)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, name, scale):
    folder = table_folder(scale)
    assert_matches_sql(getattr(jobs, name)(spark, folder), folder, getattr(jobs_sql, name.upper()), rel=1e-7)


def test_every_line_is_placed_or_set_aside(spark):
    folder = table_folder("odd")
    jobs.adjusted_price_history(spark, folder)
    aside = spark.table(f"{database_for(folder)}.price_lines_set_aside")
    assert {r["reason"] for r in aside.select("reason").distinct().collect()} <= {"no date or ticker", "no usable close", "no listing"}
    placed = jobs.splits.lines_with_listing(jobs.price_lines(spark, folder), jobs.current_listings(spark, folder))
    assert aside.count() + placed.where("reason is null").count() == jobs.price_lines(spark, folder).count()


def test_clean_form_of_tickers(spark):
    texts = ["abcd", "ABCD ", "\tABCD", "4417", "004417", " 17", "1234567", "éa", "12a"]
    found = spark.createDataFrame([(t,) for t in texts], "ticker string").select(clean_ticker("ticker"))
    assert [r[0] for r in found.collect()] == ["ABCD", "ABCD", "ABCD", "004417", "004417", "000017", "1234567", "éA", "12A"]
