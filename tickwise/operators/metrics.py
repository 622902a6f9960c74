"""Cross-sectional and per-ticker statistics of returns and traded value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.finance import TRADING_DAYS_PER_YEAR, annualize
from tickwise.operators.ranking import number_rows, top_k


def average_daily_return(returns: DataFrame, *more: Column) -> DataFrame:
    """Equal-weighted mean of each date's non-NULL daily returns.

    Every row counts once (repeats again, filled rows with return 0); NULL
    when a date has no return.  Partial averages are combined map-side, so a
    busy date costs no more than a quiet one.  ``more`` aggregates of each date
    come from the same pass.
    """
    return returns.groupBy("date").agg(F.avg("daily_return").alias("average_return"), *more)


def latest_average_returns(averages: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most recent dates of the average daily return, newest first."""
    best = top_k(averages, [F.col("date").desc()], n)
    return best.select(F.col("rank").cast("int").alias("rank"), "date", "average_return")


def average_traded_value(traded: DataFrame) -> DataFrame:
    """Mean traded value per ticker over its whole history, ranked 1..n.

    Ranked by the mean descending with NULL last, then ticker.
    """
    means = traded.groupBy("ticker").agg(F.avg("traded_value").alias("average_traded_value"))
    ranked = number_rows(means, [F.col("average_traded_value").desc_nulls_last(), F.col("ticker").asc()])
    return ranked.select("ticker", "average_traded_value", "rank")


def most_traded(traded: DataFrame) -> DataFrame:
    """The ticker with the highest mean traded value and that value."""
    means = traded.groupBy("ticker").agg(F.avg("traded_value").alias("average_traded_value"))
    best = top_k(means, [F.col("average_traded_value").desc_nulls_last(), F.col("ticker").asc()], 1)
    return best.select("ticker", "average_traded_value")


def return_deviation(returns: DataFrame, keys: list[str], periods_per_year: int = TRADING_DAYS_PER_YEAR) -> DataFrame:
    """Sample standard deviation of daily returns per group, and its annualized value."""
    return returns.groupBy(*keys).agg(
        F.count("daily_return").alias("returns"),
        F.stddev_samp("daily_return").alias("daily_std"),
    ).withColumn("annualized_std", annualize("daily_std", periods_per_year))


def volatility(returns: DataFrame, periods_per_year: int = TRADING_DAYS_PER_YEAR) -> DataFrame:
    """Per ticker: daily and annualized standard deviation of returns, ranked 1..n."""
    dev = return_deviation(returns, ["ticker"], periods_per_year)
    ranked = number_rows(dev, [F.col("annualized_std").desc_nulls_last(), F.col("ticker").asc()])
    return ranked.select("ticker", "daily_std", "annualized_std", "rank")


def most_volatile(returns: DataFrame, periods_per_year: int = TRADING_DAYS_PER_YEAR) -> DataFrame:
    """The ticker with the highest annualized deviation and both deviations."""
    dev = return_deviation(returns, ["ticker"], periods_per_year)
    best = top_k(dev, [F.col("annualized_std").desc_nulls_last(), F.col("ticker").asc()], 1)
    return best.select("ticker", "daily_std", "annualized_std")


def top_period_returns(period_returns: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` (ticker, date) rows with the highest period return.

    NULL ranks below every number; ties go to the smaller ticker, then the
    earlier date.  A ticker may appear more than once.
    """
    order = [F.col("period_return").desc_nulls_last(), F.col("ticker").asc(), F.col("date").asc()]
    best = top_k(period_returns.select("ticker", "date", "period_return"), order, k)
    return best.select(F.col("rank").cast("int").alias("rank"), "ticker", "date", "period_return")


def top_per_group(df: DataFrame, group: list[str], order: list, k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, ranked 1..k.

    A row-number filter that Spark plans as a group limit: every task keeps
    at most ``k`` rows per group before the shuffle, so a heavy group moves
    no more than a light one.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
