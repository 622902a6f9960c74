"""Returns and traded value of filled price rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.finance import percent_return
from tickwise.operators.listings import listing_on_date
from tickwise.operators.series import (
    BUCKET,
    SERIES_KEY,
    asof_lookup,
    with_lagged_value,
    with_previous_row,
)

from tickwise.plans.locations import saved


def daily_return(filled: DataFrame) -> DataFrame:
    """Percent return of each filled row against its previous known close.

    NULL for a ticker's first priced row and for a zero previous close.  A
    carried-forward row has return 0; returns are not scaled by the time
    between rows.
    """
    return filled.withColumn("daily_return", percent_return("final_close", "prev_close"))


def traded_value(filled: DataFrame) -> DataFrame:
    """Filled close times the row's own volume, in double precision."""
    return filled.withColumn("traded_value", F.col("final_close") * F.col("volume"))


def period_return_previous_row(filled: DataFrame) -> DataFrame:
    """Filled close against the raw close of the previous filled row.

    The base is the unfilled close, so the row after a gap gets NULL.  The
    horizon is one row whatever the period is called.  A fill made with
    ``previous_row_close=True`` already carries the base.
    """
    if "prev_row_close" in filled.columns:
        return filled.withColumn("period_return", percent_return("final_close", "prev_row_close")).drop(
            "prev_row_close"
        )
    with_base = with_previous_row(filled, F.col("close"), "_base")
    return with_base.withColumn("period_return", percent_return("final_close", "_base")).drop("_base")


def period_return_rows(filled: DataFrame, periods: int = 30) -> DataFrame:
    """Return over ``periods`` rows of the filled series (repeats count as rows)."""
    with_base = with_lagged_value(filled, "final_close", periods, "_base")
    return with_base.withColumn("period_return", percent_return("final_close", "_base")).drop("_base")


def daily_last_close(filled: DataFrame, key: str = SERIES_KEY) -> DataFrame:
    """One row per (ticker, date): final_close of the date's last row in series order.

    Series order is by close within a date, and rows without one come last and
    carry the close before them, so the last value is the greatest.  It is found
    without sorting, and repeated lines of a busy day collapse before they move.
    """
    return filled.groupBy(key, "date").agg(F.max("final_close").alias("day_close"))


def period_return_days(filled: DataFrame, days: int = 30, key: str = SERIES_KEY) -> DataFrame:
    """Return against the last filled close dated at least ``days`` calendar days earlier.

    Rows dated later never change earlier returns.  The base is the same for
    all rows of a date, so it is looked up among daily closes, whose number the
    calendar bounds for each series, and joined back to the rows.
    """
    series = Window.partitionBy(key).orderBy(F.unix_date("date")).rangeBetween(Window.unboundedPreceding, -days)
    bases = daily_last_close(filled, key).select(key, "date", F.last("day_close").over(series).alias("_base"))
    out = filled.join(bases, [key, "date"], "left")
    return out.withColumn("period_return", percent_return("final_close", "_base")).drop("_base")


def period_return_sessions(filled: DataFrame, listings: DataFrame, calendar: DataFrame, sessions: int = 30) -> DataFrame:
    """Return over ``sessions`` trading sessions of the venue where the ticker is listed on the row's date.

    The base is the ticker's last filled close up to the session that lies
    ``sessions`` before the last session on or before the date.  Sessions of a
    venue are numbered; a session has twice its number as its place and the days
    up to the next one have the place after it.  A fixed distance between places
    then finds the base among the daily closes of a ticker.  A ticker that changed
    venues has its closes placed once for each.
    """
    # both are read several times below; closes have one row for each ticker and date
    filled = saved(filled.select("ticker", "date", "final_close"), "filled-closes")
    closes = saved(daily_last_close(filled), "daily-closes")
    venues = listing_on_date(closes.select("ticker", "date"), listings).select("ticker", "date", "exchange")
    on_venue = closes.join(venues.select("ticker", "exchange").distinct(), "ticker")

    number = Window.partitionBy("exchange").orderBy("cal_date")
    numbered = calendar.where("is_session").select("exchange", "cal_date").distinct()
    numbered = numbered.withColumn("number", F.row_number().over(number))
    days = on_venue.select("exchange", "date").distinct()
    days = asof_lookup(days, numbered, on="cal_date", value="number", key="exchange", probe_on="date")
    between = F.when(F.col("asof_on") == F.col("date"), 0).otherwise(1)
    days = days.select("exchange", "date", between.alias("_between"), (2 * F.coalesce("asof_value", F.lit(0)) + between).alias("_place"))

    series = Window.partitionBy("ticker", "exchange").orderBy("_place")
    on_session, after_it = (
        F.max(F.struct("date", "day_close")).over(series.rangeBetween(Window.unboundedPreceding, -2 * sessions - k)) for k in (0, 1)
    )
    bases = on_venue.join(days, ["exchange", "date"])
    bases = bases.withColumn("_base", F.when(F.col("_between") == 0, on_session).otherwise(after_it)["day_close"])
    bases = venues.join(bases.select("ticker", "exchange", "date", "_base"), ["ticker", "exchange", "date"])
    out = filled.join(bases, ["ticker", "date"], "left")
    return out.select("ticker", "date", "exchange", percent_return("final_close", "_base").alias("period_return"))


__all__ = [
    "BUCKET",
    "daily_return",
    "traded_value",
    "period_return_previous_row",
    "period_return_rows",
    "daily_last_close",
    "period_return_days",
    "period_return_sessions",
]
