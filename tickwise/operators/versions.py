"""The price table as it was known at any past moment.

Vendors restate closes and deliver lines late, so a figure computed today differs
from what could be known on the evening itself.  Every value of a ticker and date
is kept with the time span in which it was the valid one.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.metrics import average_daily_return
from tickwise.operators.returns import daily_return
from tickwise.operators.series import fill_close

DAY_MICROS = 86_400_000_000


def price_versions(accepted: DataFrame) -> DataFrame:
    """One row for each ticker, date and unbroken time in which close and volume stayed the same.

    ``accepted`` has typed lines with received_at, source_file and line_no.  Of
    lines received together the greatest file and line number wins.  known_until
    is NULL for the version that is still valid.  A window holds the deliveries
    of one ticker and date.
    """
    latest = F.max(F.struct("source_file", "line_no", "close", "volume")).alias("_w")
    at = accepted.groupBy("ticker", "date", "received_at").agg(latest)
    deliveries = Window.partitionBy("ticker", "date").orderBy("received_at")
    value = F.struct("_w.close", "_w.volume")
    at = at.withColumn("_new", ~value.eqNullSafe(F.lag(value).over(deliveries))).where("_new")
    return at.select(
        "ticker", "date", "_w.close", "_w.volume",
        F.col("received_at").alias("known_from"), F.lead("received_at").over(deliveries).alias("known_until"),
    )


def prices_as_known(versions: DataFrame, moment: dt.datetime) -> DataFrame:
    """The whole price table as it stood at ``moment``: ticker, date, close and volume."""
    valid = (F.col("known_from") <= F.lit(moment)) & (F.col("known_until").isNull() | (F.col("known_until") > F.lit(moment)))
    return versions.where(valid).select("ticker", "date", "close", "volume")


def first_returns(versions: DataFrame) -> DataFrame:
    """Daily return of each ticker and date from the lines received by the end of that date in UTC.

    The previous close is the latest earlier one that was valid at that time.  A
    task holds the versions of one ticker: its dates times their restatements.
    """

    def evening_returns(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("day", kind="stable")
        day, start, until, close = (rows[c].to_numpy() for c in ("day", "start", "until", "close"))
        evening = (day + 1) * DAY_MICROS  # deliveries before this moment count
        own = np.flatnonzero((start < evening) & (until >= evening))
        base, open_, at = np.full(len(own), np.nan), np.arange(len(own)), np.searchsorted(day, day[own]) - 1
        while True:  # step back until each row has met a close that was known
            open_, at = open_[at >= 0], at[at >= 0]
            if not len(at):
                break
            found = (start[at] < evening[own[open_]]) & (until[at] >= evening[own[open_]]) & ~np.isnan(close[at])
            base[open_[found]] = close[at[found]]
            open_, at = open_[~found], at[~found] - 1
        last = np.where(np.isnan(close[own]), base, close[own])
        base[base == 0] = np.nan
        found = pd.DataFrame({"day": day[own], "daily_return": (last - base) * (100 / base)})
        return found.dropna()

    until = F.coalesce(F.unix_micros("known_until"), F.lit(2**63 - 1))
    rows = versions.select(
        "ticker", F.unix_date("date").cast("bigint").alias("day"), F.unix_micros("known_from").alias("start"), until.alias("until"), "close"
    )
    found = rows.groupBy("ticker").applyInPandas(evening_returns, "day bigint, daily_return double")
    return found.select(F.date_from_unix_date(F.col("day").cast("int")).alias("date"), "daily_return")


def average_return_revisions(versions: DataFrame) -> DataFrame:
    """Average return of each date as known that evening and as known today, with the tickers behind both."""
    # volumes do not matter here; naming what holds for every ticker lets both branches of the fill share a shuffle
    valid = versions.where("known_until is null and ticker is not null").select("date", "ticker", "close", F.lit(None).cast("double").alias("volume"))
    final = average_daily_return(daily_return(fill_close(valid)), F.count("daily_return").alias("final_tickers"))
    final = final.withColumnRenamed("average_return", "final_return")
    first = first_returns(versions).groupBy("date").agg(
        F.count("daily_return").alias("first_tickers"), F.avg("daily_return").alias("first_return")
    )
    return final.join(first, "date", "left").select(
        "date", F.coalesce("first_tickers", F.lit(0)).alias("first_tickers"), "first_return", "final_tickers", "final_return"
    )
