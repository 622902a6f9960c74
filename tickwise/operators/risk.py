"""Risk of listings and venues from split-adjusted prices.

``history`` is the price history of :mod:`tickwise.operators.splits`: one row for
each listing and date.  Windows and tasks hold the dates of one listing or one
venue, which the calendar bounds however many lines were delivered.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.finance import TRADING_DAYS_PER_YEAR

#: Makes the median distance from the median of normal values equal to their deviation.
MAD_TO_DEVIATION = 1.4826
SHORTEST_STRETCH = 20
#: Mean squared return of a stretch, in percent squared, below which it counts as calm.
LEAST_VARIANCE = 1e-4


def with_growth(history: DataFrame) -> DataFrame:
    """Add growth, each adjusted close divided by that of the listing's previous date."""
    series = Window.partitionBy("listing_id").orderBy("date")
    return history.withColumn("growth", F.try_divide("adjusted_close", F.lag("adjusted_close").over(series)))


def middle(values: np.ndarray) -> np.ndarray:
    """Median of each row, without its NaN values; every row needs a number."""
    ordered, n = np.sort(values, axis=1), np.count_nonzero(~np.isnan(values), axis=1)
    at = np.arange(len(values))
    return (ordered[at, (n - 1) // 2] + ordered[at, n // 2]) / 2


def suspect_closes(history: DataFrame, neighbours: int = 10, limit: float = 5.0) -> DataFrame:
    """Closes more than ``limit`` deviations from the median of their neighbours in time.

    A row is compared with ``neighbours`` rows before and after it.  Medians are
    used for level and deviation, so that the outlier itself does not hide.
    """

    def far_off(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("day")
        close = rows["adjusted_close"].to_numpy()
        around = np.lib.stride_tricks.sliding_window_view(np.pad(close, neighbours, constant_values=np.nan), 2 * neighbours + 1)
        median = middle(around)
        spread = MAD_TO_DEVIATION * middle(np.abs(around - median[:, None]))
        off = np.abs(close - median)
        return rows.assign(median_close=median, spread=spread)[(off > limit * spread) & (off > 1e-9 * median)]

    rows = history.where("adjusted_close is not null").select("listing_id", F.unix_date("date").alias("day"), "adjusted_close")
    found = rows.groupBy("listing_id").applyInPandas(
        far_off, "listing_id bigint, day int, adjusted_close double, median_close double, spread double"
    )
    return found.select("listing_id", F.date_from_unix_date("day").alias("date"), "adjusted_close", "median_close", "spread")


def best_stretches(squares: np.ndarray) -> list[int]:
    """Borders of the stretches with the least total cost; see :func:`volatility_regimes`."""
    n = len(squares)
    if n < 2 * SHORTEST_STRETCH:
        return [0, n]
    sums = np.append(0.0, np.cumsum(squares))
    cost, came_from = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=np.int64)
    cost[0] = 0.0
    for end in range(SHORTEST_STRETCH, n + 1):
        start = np.arange(end - SHORTEST_STRETCH + 1)
        size = end - start
        total = cost[start] + size * np.log(np.maximum((sums[end] - sums[start]) / size, LEAST_VARIANCE))
        came_from[end] = total.argmin()
        cost[end] = total[came_from[end]] + 2 * np.log(n)
    borders = [n]
    while borders[-1]:
        borders.append(int(came_from[borders[-1]]))
    return borders[::-1]


def volatility_regimes(history: DataFrame) -> DataFrame:
    """Each listing's history in stretches of steady volatility.

    Of all divisions into stretches of at least SHORTEST_STRETCH returns the one
    that describes the returns best is taken: the number of returns times the
    logarithm of their mean square, summed over stretches, plus a price for each
    stretch that grows with the logarithm of the history's length.
    """

    def divide(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("date")
        squares, dates = rows["change"].to_numpy() ** 2, rows["date"].to_numpy()
        borders = best_stretches(squares)
        found = [
            (rows["listing_id"].iloc[0], dates[a], dates[b - 1], b - a, np.sqrt(TRADING_DAYS_PER_YEAR * max(squares[a:b].mean(), LEAST_VARIANCE)))
            for a, b in zip(borders, borders[1:])
        ]
        return pd.DataFrame(found, columns=["listing_id", "first_date", "last_date", "returns", "annualized_std"])

    changes = with_growth(history).where("growth is not null").select("listing_id", "date", ((F.col("growth") - 1) * 100).alias("change"))
    return changes.groupBy("listing_id").applyInPandas(
        divide, "listing_id bigint, first_date date, last_date date, returns bigint, annualized_std double"
    )


def value_at_risk_backtest(history: DataFrame, days: int = 250, place: int = 3) -> DataFrame:
    """Daily loss limit of each venue from its latest ``days`` returns, and how often losses exceeded it.

    The limit is the ``place``-th worst of those returns, 99 % with the defaults.
    """
    market = with_growth(history).where("growth is not null").groupBy("exchange", "date")
    market = market.agg(((F.avg("growth") - 1) * 100).alias("market_return"))
    by_date = Window.partitionBy("exchange").orderBy("date")
    earlier = F.collect_list("market_return").over(by_date.rowsBetween(-days, -1))
    rows = market.withColumn("_earlier", earlier).where(F.size("_earlier") == days)
    rows = rows.select("exchange", "date", "market_return", (-F.get(F.sort_array("_earlier"), F.lit(place - 1))).alias("value_at_risk"))
    rows = rows.withColumn("breach", F.col("market_return") < -F.col("value_at_risk") - 1e-9)
    return rows.withColumn("breaches", F.count_if("breach").over(by_date.rowsBetween(1 - days, 0)))


def peak_suspensions(history: DataFrame, calendar: DataFrame, fewest: int = 5) -> DataFrame:
    """For each venue, the most listings suspended on one session, the first such session and their number.

    A listing is suspended between two neighbouring dates of its history if at
    least ``fewest`` sessions of its venue lie between them.  Only days inside
    gaps are laid out, so the work grows with the gaps.
    """
    series = Window.partitionBy("listing_id").orderBy("date")
    gaps = history.select("listing_id", "exchange", "date", F.lag("date").over(series).alias("_before"))
    gaps = gaps.where(F.date_diff("date", "_before") > fewest)
    day = F.explode(F.sequence(F.date_add("_before", 1), F.date_sub("date", 1))).alias("cal_date")
    sessions = calendar.where("is_session").select("exchange", "cal_date").distinct()
    inside = gaps.select("exchange", "listing_id", "date", day).join(sessions, ["exchange", "cal_date"])
    gap = Window.partitionBy("listing_id", "date")
    inside = inside.withColumn("_sessions", F.count("*").over(gap)).where(F.col("_sessions") >= fewest)
    suspended = inside.groupBy("exchange", "cal_date").agg(F.count("*").alias("most_suspended"))
    levels = suspended.groupBy("exchange", "most_suspended").agg(
        F.min("cal_date").alias("first_session"), F.count("*").alias("sessions")
    )
    peak = levels.groupBy("exchange").agg(F.max(F.struct("most_suspended", "first_session", "sessions")).alias("_p"))
    return peak.select("exchange", "_p.*")


def monthly_volatility(history: DataFrame, fewest: int = 10) -> DataFrame:
    """listing_id, month (counted from year 0) and annualized deviation of at least ``fewest`` daily returns."""
    change = (F.col("growth") - 1) * 100
    month = (F.year("date") * 12 + F.month("date") - 1).alias("month")
    found = with_growth(history).groupBy("listing_id", month).agg(
        F.count("growth").alias("_n"), (F.stddev_samp(change) * F.sqrt(F.lit(TRADING_DAYS_PER_YEAR))).alias("volatility")
    )
    return found.where(F.col("_n") >= fewest).drop("_n")


def volatility_forecast(volatility: DataFrame, months: int = 12) -> DataFrame:
    """Forecast of each listing's volatility for the month after each measured one.

    A month's volatility is a noisy measure, so the forecast lies between it and
    the mean of the listing's last ``months``.  How far is learned from all
    listings' forecasts of earlier months only, by least squares.  ``volatility``
    comes from :func:`monthly_volatility` and is read several times, so pass a
    stored table.
    """
    past = Window.partitionBy("listing_id").orderBy("month").rangeBetween(1 - months, 0)
    rows = volatility.select(
        "listing_id", (F.col("month") + 1).alias("month"), F.col("volatility").alias("previous"), F.avg("volatility").over(past).alias("_level")
    )
    rows = rows.join(volatility.withColumnRenamed("volatility", "actual"), ["listing_id", "month"], "left")
    move, wanted = F.col("previous") - F.col("_level"), F.col("actual") - F.col("_level")
    sums = rows.groupBy("month").agg(
        F.coalesce(F.sum(move * wanted), F.lit(0.0)).alias("_xy"),
        F.coalesce(F.sum(F.when(F.col("actual").isNotNull(), move * move)), F.lit(0.0)).alias("_xx"),
    )
    # one row a month: a single window holds the whole history
    earlier = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    weight = F.coalesce(F.try_divide(F.sum("_xy").over(earlier), F.sum("_xx").over(earlier)), F.lit(0.5))
    weights = sums.select("month", F.greatest(F.lit(0.0), F.least(F.lit(1.0), weight)).alias("_weight"))
    first_day = F.make_date(F.floor(F.col("month") / 12).cast("int"), (F.col("month") % 12 + 1).cast("int"), F.lit(1))
    return rows.join(weights, "month").select(
        "listing_id", first_day.alias("month"), "previous", "actual", (F.col("_level") + F.col("_weight") * move).alias("forecast")
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Mean error of the forecasts beside that of taking the previous month's volatility."""
    return forecasts.where("actual is not null").agg(
        F.count("*").alias("forecasts"),
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("forecast_error"),
        F.avg(F.abs(F.col("previous") - F.col("actual"))).alias("previous_month_error"),
    )
