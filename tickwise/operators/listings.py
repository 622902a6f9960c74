"""The listing master and the trading calendar joined to price rows.

Listings hold one row per version of a listing; the current version is the
latest update.  A price row takes the listing whose ticker text equals its
own and whose listed period covers its date.

The match is computed once per distinct (ticker, date) rather than once
per row: distinct keys are bounded by tickers times trading days, however
many lines repeat a key, and the range test runs on that small side.  The
match is then joined back to the rows on (ticker, date), a key that spreads
even the busiest ticker over its days.  Spark's adaptive execution
broadcasts the listing side only after measuring it at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LISTING_COLUMNS = (
    "listing_id",
    "ticker",
    "exchange",
    "company_name",
    "sector",
    "currency",
    "listed_on",
    "delisted_on",
    "updated_at",
)


def listing_current(listings: DataFrame) -> DataFrame:
    """One row per listing_id: the version with the greatest updated_at.

    Versions equal in listing_id and updated_at are identical, so the
    maximum of a struct led by updated_at picks the current one exactly.
    """
    rest = [c for c in LISTING_COLUMNS if c not in ("listing_id", "updated_at")]
    latest = listings.groupBy("listing_id").agg(
        F.max(F.struct("updated_at", *rest)).alias("_v")
    )
    return latest.select(
        "listing_id", *[F.col("_v").getField(c).alias(c) for c in rest], F.col("_v.updated_at").alias("updated_at")
    ).select(*LISTING_COLUMNS)


def ticker_reuse(current: DataFrame) -> DataFrame:
    """(exchange, ticker) pairs held by more than one listing, with the listed-on range."""
    return (
        current.groupBy("exchange", "ticker")
        .agg(
            F.count_distinct("listing_id").alias("listings"),
            F.min("listed_on").alias("first_listed_on"),
            F.max("listed_on").alias("last_listed_on"),
        )
        .where(F.col("listings") > 1)
    )


def in_force(date: Column, listed_on: Column, delisted_on: Column) -> Column:
    """True when a listing is in force on ``date``: listed_on <= date < delisted_on."""
    return (listed_on <= date) & (delisted_on.isNull() | (date < delisted_on))


def listing_on_date(keys: DataFrame, current: DataFrame) -> DataFrame:
    """For distinct (ticker, date) keys, the smallest in-force listing's id, exchange and sector.

    Keys without a match are absent; callers left-join the result.
    """
    lst = current.select(
        F.col("ticker").alias("_l_ticker"), "listing_id", "exchange", "sector", "listed_on", "delisted_on"
    )
    cond = (F.col("ticker") == F.col("_l_ticker")) & in_force(
        F.col("date"), F.col("listed_on"), F.col("delisted_on")
    )
    matched = keys.join(lst, cond, "inner")
    best = matched.groupBy("ticker", "date").agg(F.min(F.struct("listing_id", "exchange", "sector")).alias("_m"))
    return best.select(
        "ticker",
        "date",
        F.col("_m.listing_id").alias("listing_id"),
        F.col("_m.exchange").alias("exchange"),
        F.col("_m.sector").alias("sector"),
    )


def attach_listing(rows: DataFrame, current: DataFrame) -> DataFrame:
    """Every row once, with listing_id, exchange and sector of its match or NULLs."""
    keys = rows.select("ticker", "date").distinct()
    return rows.join(listing_on_date(keys, current), ["ticker", "date"], "left")


def off_calendar_lines(clean_lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Accepted lines dated on a day their venue does not trade, with the reason.

    The calendar has one row per venue and weekday, a fixed size that does
    not grow with the price data, so it is broadcast to the line scan.
    """
    cal = calendar.select(
        F.col("exchange").alias("_c_exchange"), F.col("cal_date").alias("_c_date"), "is_session"
    )
    joined = clean_lines.join(
        F.broadcast(cal),
        (F.col("exchange") == F.col("_c_exchange")) & (F.col("date") == F.col("_c_date")),
        "left",
    )
    weekend = F.dayofweek("date").isin(1, 7)
    reason = (
        F.when(F.col("is_session"), F.lit(None).cast("string"))
        .when(F.col("_c_date").isNotNull(), F.lit("holiday"))
        .when(weekend, F.lit("weekend"))
        .otherwise(F.lit("outside"))
    )
    return joined.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "source_file", "line_no", "exchange", "ticker", "date", "reason"
    )


def calendar_gaps(clean_lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sessions missing from each (exchange, ticker) series between its first and last date.

    Each series is reduced to its distinct dates, at most one per calendar
    day, so the per-series window that pairs each date with the next is
    bounded by the calendar, not by the number of lines.  Only the days
    strictly inside a pair with a hole are expanded and matched against
    the venue's sessions, so the work grows with the gaps, not with the
    product of series and calendar.
    """
    from pyspark.sql import Window

    days = clean_lines.select("exchange", "ticker", "date").distinct()
    w = Window.partitionBy("exchange", "ticker").orderBy("date")
    pairs = days.withColumn("_next", F.lead("date").over(w)).where(
        F.col("_next").isNotNull() & (F.datediff("_next", "date") > 1)
    )
    inside = pairs.select(
        "exchange",
        "ticker",
        F.explode(F.sequence(F.date_add("date", 1), F.date_sub("_next", 1))).alias("session_date"),
    )
    sessions = calendar.where(F.col("is_session")).select(
        F.col("exchange").alias("_c_exchange"), F.col("cal_date").alias("_c_date")
    )
    return inside.join(
        F.broadcast(sessions),
        (F.col("exchange") == F.col("_c_exchange")) & (F.col("session_date") == F.col("_c_date")),
        "inner",
    ).select("exchange", "ticker", "session_date")
