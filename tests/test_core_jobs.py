"""Core jobs compared with their DuckDB statements over the same tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_matches_sql, table_folder
from tickwise import jobs, jobs_sql

CORE = [
    ("read_price_lines", jobs_sql.READ_PRICE_LINES),
    ("clean_prices", jobs_sql.CLEAN_PRICES),
    ("rejected_rows", jobs_sql.REJECTED_ROWS),
    ("rejected_row_count", jobs_sql.REJECTED_ROW_COUNT),
    ("fill_close", jobs_sql.FILL_CLOSE),
    ("fill_close_keep_leading", jobs_sql.FILL_CLOSE_KEEP_LEADING),
    ("asof_last_close", jobs_sql.ASOF_LAST_CLOSE),
    ("daily_return", jobs_sql.DAILY_RETURN),
    ("traded_value", jobs_sql.TRADED_VALUE),
    ("average_daily_return", jobs_sql.AVERAGE_DAILY_RETURN),
    ("latest_average_returns", jobs_sql.LATEST_AVERAGE_RETURNS),
    ("average_traded_value", jobs_sql.AVERAGE_TRADED_VALUE),
    ("most_traded", jobs_sql.MOST_TRADED),
    ("volatility", jobs_sql.VOLATILITY),
    ("most_volatile", jobs_sql.MOST_VOLATILE),
    ("period_return_previous_row", jobs_sql.PERIOD_RETURN_PREVIOUS_ROW),
    ("period_return_30_rows", jobs_sql.PERIOD_RETURN_30_ROWS),
    ("period_return_30_days", jobs_sql.PERIOD_RETURN_30_DAYS),
    ("top_period_returns", jobs_sql.TOP_PERIOD_RETURNS),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CORE, ids=[c[0] for c in CORE])
def test_job_matches_duckdb_statement(spark, scale, name, sql):
    folder = table_folder(scale)
    assert_matches_sql(getattr(jobs, name)(spark, folder), folder, sql, rel=1e-9, abs_tol=1e-7)
