"""Validation, listing, calendar and analytics jobs compared with their DuckDB statements."""

from __future__ import annotations

import math

import pytest

from tests.conftest import assert_matches_sql, duck_for, table_folder
from tickwise import jobs, jobs_sql
from tickwise.operators import validation

JOBS = [
    ("price_quality_by_exchange", jobs_sql.PRICE_QUALITY_BY_EXCHANGE),
    ("close_parse_failures", jobs_sql.CLOSE_PARSE_FAILURES),
    ("date_parse_failures_by_file", jobs_sql.DATE_PARSE_FAILURES_BY_FILE),
    ("duplicate_price_keys", jobs_sql.DUPLICATE_PRICE_KEYS),
    ("repeated_lines", jobs_sql.REPEATED_LINES),
    ("dedupe_price_lines", jobs_sql.DEDUPE_PRICE_LINES),
    ("late_lines", jobs_sql.LATE_LINES),
    ("ohlc_inconsistencies", jobs_sql.OHLC_INCONSISTENCIES),
    ("restated_price_changes", jobs_sql.RESTATED_PRICE_CHANGES),
    ("off_calendar_lines", jobs_sql.OFF_CALENDAR_LINES),
    ("calendar_gaps", jobs_sql.CALENDAR_GAPS),
    ("fill_run_lengths", jobs_sql.FILL_RUN_LENGTHS),
    ("listing_current", jobs_sql.LISTING_CURRENT),
    ("ticker_reuse", jobs_sql.TICKER_REUSE),
    ("prices_with_listing", jobs_sql.PRICES_WITH_LISTING),
    ("average_daily_return_by_exchange", jobs_sql.AVERAGE_DAILY_RETURN_BY_EXCHANGE),
    ("average_daily_return_by_sector", jobs_sql.AVERAGE_DAILY_RETURN_BY_SECTOR),
    ("traded_value_by_exchange", jobs_sql.TRADED_VALUE_BY_EXCHANGE),
    ("most_volatile_by_exchange", jobs_sql.MOST_VOLATILE_BY_EXCHANGE),
    ("period_return_30_sessions", jobs_sql.PERIOD_RETURN_30_SESSIONS),
    ("volatility_by_year", jobs_sql.VOLATILITY_BY_YEAR),
    ("rolling_volatility_30_rows", jobs_sql.ROLLING_VOLATILITY_30_ROWS),
    ("monthly_returns", jobs_sql.MONTHLY_RETURNS),
    ("yearly_returns", jobs_sql.YEARLY_RETURNS),
    ("max_drawdown", jobs_sql.MAX_DRAWDOWN),
    ("top_daily_gainers", jobs_sql.TOP_DAILY_GAINERS),
    ("most_traded_by_year", jobs_sql.MOST_TRADED_BY_YEAR),
    ("market_beta", jobs_sql.MARKET_BETA),
    ("ewma_volatility", jobs_sql.EWMA_VOLATILITY),
    ("cross_sectional_dispersion", jobs_sql.CROSS_SECTIONAL_DISPERSION),
    ("split_candidates", jobs_sql.SPLIT_CANDIDATES),
    ("price_coverage_by_ticker", jobs_sql.PRICE_COVERAGE_BY_TICKER),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", JOBS, ids=[j[0] for j in JOBS])
def test_job_matches_duckdb_statement(spark, scale, name, sql):
    folder = table_folder(scale)
    assert_matches_sql(getattr(jobs, name)(spark, folder), folder, sql, rel=1e-9, abs_tol=1e-7)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_approx_median_within_rank_bound(spark, scale):
    folder = table_folder(scale)
    got = {r["date"]: (r["returns"], r["median_return"]) for r in jobs.approx_median_daily_return(spark, folder).collect()}
    con = duck_for(folder)
    exact = con.execute(
        "WITH " + jobs_sql.RETURNS_CTE + "\nSELECT date, list(daily_return ORDER BY daily_return) FROM returns "
        "WHERE daily_return IS NOT NULL GROUP BY date"
    ).fetchall()
    assert len(got) == len(exact)
    for date, values in exact:
        n = len(values)
        returns, median = got[date]
        assert returns == n
        m, e = math.ceil(n / 2), math.ceil(0.01 * n)
        assert values[max(1, m - e) - 1] <= median <= values[min(n, m + e) - 1]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_approx_distinct_tickers_within_five_percent(spark, scale):
    folder = table_folder(scale)
    got = {r["date"]: r["distinct_tickers"] for r in jobs.approx_distinct_tickers_per_date(spark, folder).collect()}
    con = duck_for(folder)
    exact = dict(
        con.execute("WITH " + jobs_sql.CLEAN_CTE + "\nSELECT date, count(DISTINCT ticker) FROM clean GROUP BY date").fetchall()
    )
    assert got.keys() == exact.keys()
    for date, n in exact.items():
        assert abs(got[date] - n) <= 0.05 * n


def test_only_contradicting_lines_are_told_apart(spark):
    found = jobs.ohlc_inconsistencies(spark, table_folder("sf0.001"))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    # the aggregate that drops copies stands above the filter
    assert plan.index("Aggregate") < plan.index("Filter") and "remarks" not in plan.split("Filter")[0]


def test_lines_are_dealt_by_key_before_they_are_sorted(spark):
    # sorting before the shuffle would hold a reading task's whole part of a file in memory
    lines = jobs.price_lines(spark, table_folder("sf0.001"))
    plan = validation.dedupe_price_lines(lines.unionAll(lines))._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" in plan and "Sort" in plan
    assert not any(word in plan[plan.index("Exchange"):] for word in ("Aggregate", "Sort"))
