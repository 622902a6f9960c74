"""Properties of the fill and returns over generated series, and plan checks."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import table_folder
from tickwise import jobs
from tickwise.operators import returns, series

SCHEMA = "ticker string, date date, close double, volume double"

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["A", "B", "C"]),
        st.integers(min_value=0, max_value=90).map(lambda d: dt.date(2024, 1, 1) + dt.timedelta(days=d)),
        st.one_of(st.none(), st.floats(min_value=0.5, max_value=500, allow_nan=False).map(lambda x: round(x, 2))),
        st.one_of(st.none(), st.integers(min_value=0, max_value=10_000).map(float)),
    ),
    min_size=1,
    max_size=40,
)

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _fill(spark, rows, leading="keep"):
    return series.fill_close(spark.createDataFrame(rows, SCHEMA), leading=leading)


def _null_safe(value):
    return (value is None, value if value is not None else 0)


def _row_key(row):
    return [_null_safe(v) for v in row]


def _multiset(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=_row_key)


@SLOW
@given(rows_strategy)
def test_fill_keeps_rows_and_known_prices(spark, rows):
    out = _fill(spark, rows).collect()
    assert len(out) == len(rows)
    for r in out:
        if r.close is not None:
            assert r.final_close == r.close
        if r.final_close is None:
            assert r.prev_close is None and r.close is None


@SLOW
@given(rows_strategy)
def test_input_order_and_partitioning_do_not_matter(spark, rows):
    cols = list(series.FILL_COLUMNS)
    a = _multiset(_fill(spark, rows), cols)
    shuffled = spark.createDataFrame(list(reversed(rows)), SCHEMA).repartition(3)
    b = _multiset(series.fill_close(shuffled, leading="keep"), cols)
    assert a == b


@SLOW
@given(rows_strategy)
def test_tickers_do_not_affect_each_other(spark, rows):
    cols = list(series.FILL_COLUMNS)
    whole = _multiset(_fill(spark, rows), cols)
    apart = []
    for t in {r[0] for r in rows}:
        apart += _multiset(_fill(spark, [r for r in rows if r[0] == t]), cols)
    assert whole == sorted(apart, key=_row_key)


@SLOW
@given(rows_strategy)
def test_doubling_prices_leaves_returns_unchanged(spark, rows):
    doubled = [(t, d, None if c is None else c * 2, v) for t, d, c, v in rows]
    cols = ["ticker", "date", "daily_return"]
    a = _multiset(returns.daily_return(_fill(spark, rows, "drop")), cols)
    b = _multiset(returns.daily_return(_fill(spark, doubled, "drop")), cols)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:2] == y[:2]
        assert (x[2] is None and y[2] is None) or abs(x[2] - y[2]) <= 1e-9 * max(1.0, abs(x[2]))


@SLOW
@given(rows_strategy, st.integers(min_value=1, max_value=60))
def test_later_rows_never_change_earlier_returns(spark, rows, cut):
    cutoff = dt.date(2024, 1, 1) + dt.timedelta(days=cut)
    cols = ["ticker", "date", "daily_return"]
    full = returns.daily_return(_fill(spark, rows, "drop")).where(F.col("date") < F.lit(cutoff))
    early = returns.daily_return(_fill(spark, [r for r in rows if r[1] < cutoff], "drop"))
    assert _multiset(full, cols) == _multiset(early, cols)


def _final_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_jobs_run_without_python_evaluation(spark):
    folder = table_folder("sf0.001")
    for name in ("clean_prices", "fill_close", "daily_return", "average_daily_return", "volatility",
                 "period_return_30_days", "prices_with_listing", "ewma_volatility"):
        plan = getattr(jobs, name)(spark, folder)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_fill_reads_the_price_lines_once(spark):
    plan = _final_plan(jobs.fill_close(spark, table_folder("sf0.001")))
    assert "ReusedExchange" in plan


@SLOW
@given(rows_strategy, st.sampled_from(["drop", "keep"]))
def test_fused_previous_row_close_equals_separate_pass(spark, rows, leading):
    df = spark.createDataFrame(rows, SCHEMA)
    cols = ["ticker", "date", "close", "volume", "final_close", "period_return"]
    fused = returns.period_return_previous_row(series.fill_close(df, leading=leading, previous_row_close=True))
    separate = returns.period_return_previous_row(series.fill_close(df, leading=leading))
    assert _multiset(fused, cols) == _multiset(separate, cols)


def test_daily_measures_scan_rows_in_one_window(spark):
    from tickwise.plans.daily_job import per_row_measures

    lines = spark.read.parquet(table_folder("sf0.001") + "/price_rows.parquet")
    plan = per_row_measures(lines)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Window [last(") == 1


def test_many_copies_of_a_line_expand_exactly(spark):
    n = series.COPY_CHUNK + 4_465
    lines = spark.range(n).select(
        F.lit("B").alias("ticker"),
        F.lit(dt.date(2024, 1, 2)).alias("date"),
        F.lit(7.0).alias("close"),
        F.lit(3.0).alias("volume"),
    )
    filled = series.fill_close(lines, previous_row_close=True)
    counts = filled.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("prev_date").alias("with_prev"),
        F.count("prev_row_close").alias("with_prev_row"),
    ).first()
    assert (counts["rows"], counts["with_prev"], counts["with_prev_row"]) == (n, n - 1, n - 1)


def test_copies_collapse_before_the_series_shuffle(spark):
    plan = jobs.fill_close(spark, table_folder("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan
