"""Prices per listing with declared splits divided out, and what is built on them.

Vendors deliver prices as traded, so a 2 for 1 split shows as a fall by half,
and a misspelt ticker starts a series of its own.  The price history here
assigns every usable line to its listing, keeps the latest version of each
date and divides out later splits.  Indexes and backtests start from it.

A listing has few splits, and few listings ever share a ticker.  Both are
attached to rows as short arrays, so a price row is never multiplied by a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.finance import percent_return
from tickwise.operators.analytics import SPLIT_FACTORS
from tickwise.operators.cleaning import clean_prices, typed_prices
from tickwise.operators.listings import in_force, listing_on_date

#: A move is split-like when its logarithm is nearer than this to that of a usual factor.
LOG_TOLERANCE = 0.1
#: Months from the start of the ranked return to the holding month.
LOOKBACK_MONTHS = 12


def current_actions(actions: DataFrame) -> DataFrame:
    """The latest version of each declared split, without those that name no shares."""
    latest = F.max(F.struct("updated_at", "listing_id", "effective_on", "new_shares", "old_shares")).alias("_v")
    found = actions.groupBy("action_id").agg(latest).select("action_id", "_v.*")
    return found.where((F.col("new_shares") > 0) & (F.col("old_shares") > 0))


def splits_by_listing(actions: DataFrame) -> DataFrame:
    """listing_id and its splits: an array of (effective_on, ratio)."""
    ratio = (F.col("new_shares") / F.col("old_shares")).alias("ratio")
    splits = F.sort_array(F.collect_list(F.struct("effective_on", ratio))).alias("splits")
    return current_actions(actions).groupBy("listing_id").agg(splits)


def split_product(splits: Column, chosen) -> Column:
    """Product of the ratios of the splits for whose day ``chosen`` holds; 1 if there are none."""
    picked = F.filter(splits, lambda s: chosen(s["effective_on"]))
    return F.coalesce(F.aggregate(picked, F.lit(1.0), lambda product, s: product * s["ratio"]), F.lit(1.0))


def adjusted_daily_return(filled: DataFrame, listings: DataFrame, actions: DataFrame) -> DataFrame:
    """Daily returns against a previous close that is restated for splits since then.

    ``filled`` has the filled rows and ``listings`` the current listing
    versions.  Every row stays once.  Carried-forward rows have no split: it
    is divided out on the next row with a close of its own.
    """
    keys = filled.select("ticker", "date").distinct()
    matched = listing_on_date(keys, listings).join(splits_by_listing(actions), "listing_id")
    rows = filled.join(matched.select("ticker", "date", "splits"), ["ticker", "date"], "left")
    since = split_product(F.col("splits"), lambda day: (F.col("prev_date") < day) & (day <= F.col("date")))
    rows = rows.withColumn("split_factor", F.when(F.col("close").isNotNull(), since).otherwise(1.0))
    rows = rows.withColumn("_base", F.col("prev_close") / F.col("split_factor"))
    return rows.select(
        "ticker", "date", "final_close", "prev_close", "split_factor",
        percent_return("final_close", "_base").alias("adjusted_return"),
    )


def clean_ticker(ticker: str | Column) -> Column:
    """A ticker without surrounding white space, in capitals; short numbers get leading zeros up to six digits."""
    text = F.regexp_replace(ticker, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")
    text = F.translate(text, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    return F.when(text.rlike("^[0-9]{1,5}$"), F.lpad(text, 6, "0")).otherwise(text)


def ticker_repairs(lines: DataFrame, listings: DataFrame) -> DataFrame:
    """Spellings that no listing of their venue has, their lines, and the listed ticker they stand for."""
    clean = clean_prices(lines, keep=("source_file", "line_no", "exchange"))
    found = clean.select("exchange", "ticker", "source_file", "line_no").distinct()
    found = found.groupBy("exchange", "ticker").agg(F.count("*").alias("lines"))
    listed = listings.select("exchange", "ticker").distinct()
    odd = found.join(listed, ["exchange", "ticker"], "left_anti").withColumn("_clean", clean_ticker("ticker"))
    names = listed.select("exchange", F.col("ticker").alias("_clean"), F.col("ticker").alias("repaired_ticker"))
    return odd.join(names, ["exchange", "_clean"], "left").select("exchange", "ticker", "lines", "repaired_ticker")


def lines_with_listing(lines: DataFrame, listings: DataFrame) -> DataFrame:
    """Every price line with its listing_id, or with the reason why it is set aside.

    A line belongs to the listing of its venue that has the clean form of its
    ticker and is in force on its date, the smallest listing_id if several are.
    """
    typed = typed_prices(lines, keep=("source_file", "line_no", "received_at", "exchange"))
    typed = typed.withColumn("_clean", clean_ticker("ticker"))
    periods = F.sort_array(F.collect_list(F.struct("listing_id", "listed_on", "delisted_on"))).alias("_periods")
    owners = listings.groupBy("exchange", F.col("ticker").alias("_clean")).agg(periods)
    valid = F.filter("_periods", lambda p: in_force(F.col("date"), p["listed_on"], p["delisted_on"]))
    out = typed.join(owners, ["exchange", "_clean"], "left").withColumn("listing_id", F.get(valid, F.lit(0))["listing_id"])
    reason = (
        F.when(F.col("date").isNull() | F.col("ticker").isNull(), F.lit("no date or ticker"))
        .when(F.col("close").isNull() | (F.col("close") <= 0), F.lit("no usable close"))
        .when(F.col("listing_id").isNull(), F.lit("no listing"))
    )
    return out.withColumn("reason", reason).drop("_clean", "_periods")


def price_history(placed: DataFrame, actions: DataFrame) -> DataFrame:
    """One price per listing and date from placed lines, as traded and adjusted for later splits.

    The latest delivered line of a date wins.  Versions are reduced before the
    shuffle, so a line delivered very many times moves once for each task.
    """
    latest = F.max(F.struct("received_at", "source_file", "line_no", "close", "volume")).alias("_w")
    best = placed.where("reason is null").groupBy("listing_id", "exchange", "date").agg(latest)
    best = best.join(splits_by_listing(actions), "listing_id", "left")
    later = split_product(F.col("splits"), lambda day: day > F.col("date"))
    best = best.select("listing_id", "exchange", "date", "_w.close", "_w.volume", later.alias("split_factor"))
    return best.withColumns({
        "adjusted_close": F.col("close") / F.col("split_factor"),
        "adjusted_volume": F.col("volume") * F.col("split_factor"),
    })


def exchange_index(history: DataFrame) -> DataFrame:
    """Equal-weighted index of each venue, chained from adjusted closes and starting at 100.

    Windows span the dates of one listing or one venue, which the calendar bounds.
    """
    series = Window.partitionBy("listing_id").orderBy("date")
    growth = F.try_divide("adjusted_close", F.lag("adjusted_close").over(series))
    days = history.withColumn("growth", growth).groupBy("exchange", "date").agg(
        F.count("growth").alias("members"), F.coalesce(F.avg("growth"), F.lit(1.0)).alias("_mean")
    )
    so_far = Window.partitionBy("exchange").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return days.select("exchange", "date", "members", (100 * F.product("_mean").over(so_far)).alias("index_level"))


def split_reconciliation(history: DataFrame, actions: DataFrame, calendar: DataFrame) -> DataFrame:
    """Declared splits that prices confirm or do not show, and split-like moves that nobody declared.

    An undeclared move counts only between neighbouring sessions of the venue.
    """
    series = Window.partitionBy("listing_id").orderBy("date")
    pairs = history.select(
        "listing_id", "exchange", "date", F.lag("date").over(series).alias("previous_date"),
        (F.lag("close").over(series) / F.col("close")).alias("observed_factor"),
    ).where("previous_date is not null")
    pairs = pairs.join(splits_by_listing(actions), "listing_id", "left")

    def within(day: Column) -> Column:
        return (F.col("previous_date") < day) & (day <= F.col("date"))

    declared = F.coalesce(F.exists("splits", lambda s: within(s["effective_on"])), F.lit(False))
    pairs = pairs.withColumn("declared_factor", F.when(declared, split_product(F.col("splits"), within)))
    move = F.ln("observed_factor")
    seen = F.abs(move - F.ln("declared_factor")) < F.abs(move)
    nearest = F.least(*(F.abs(F.abs(move) - F.ln(F.lit(float(f)))) for f in SPLIT_FACTORS))
    status = F.when(declared, F.when(seen, "confirmed").otherwise("not_seen")).when(nearest < LOG_TOLERANCE, "undeclared")
    found = pairs.withColumn("status", status).where("status is not null")

    gaps = found.where("status = 'undeclared' and date_diff(date, previous_date) > 1")
    days = F.explode(F.sequence(F.date_add("previous_date", 1), F.date_sub("date", 1))).alias("cal_date")
    sessions = calendar.where("is_session").select("exchange", "cal_date")
    apart = gaps.select("listing_id", "date", "exchange", days).join(sessions, ["exchange", "cal_date"], "left_semi")
    apart = apart.select("listing_id", "date", F.lit("undeclared").alias("status")).distinct()
    return found.join(apart, ["listing_id", "date", "status"], "left_anti").select(
        "listing_id", "date", "previous_date", "declared_factor", "observed_factor", "status"
    )


def month_closes(history: DataFrame) -> DataFrame:
    """listing_id, month (counted from year 0) and the adjusted close of its last date."""
    month = (F.year("date") * 12 + F.month("date") - 1).alias("month")
    return history.groupBy("listing_id", month).agg(F.max_by("adjusted_close", "date").alias("close"))


def momentum_backtest(closes: DataFrame) -> DataFrame:
    """Monthly returns of the tenth of listings with the best earlier returns, and of all.

    ``closes`` comes from :func:`month_closes`; it is read several times, so
    pass a stored table.  A listing without a price in a month returns 0.
    """

    def shifted(months: int, name: str) -> DataFrame:
        return closes.select("listing_id", (F.col("month") + months).alias("month"), F.col("close").alias(name))

    key = ["listing_id", "month"]
    rows = shifted(1, "_last").join(shifted(LOOKBACK_MONTHS, "_first"), key).join(shifted(0, "_now"), key, "left")
    rows = rows.join(closes.select("month").distinct(), "month", "left_semi")
    best = Window.partitionBy("month").orderBy((F.col("_last") / F.col("_first")).desc(), "listing_id")
    gain = F.coalesce((F.col("_now") / F.col("_last") - 1) * 100, F.lit(0.0))
    rows = rows.select("month", gain.alias("_gain"), F.row_number().over(best).alias("_place"))
    rows = rows.withColumn("_held", F.col("_place") <= F.ceil(F.count("*").over(Window.partitionBy("month")) / 10))
    months = rows.groupBy("month").agg(
        F.count("*").alias("eligible"),
        F.count_if("_held").alias("held"),
        F.avg(F.when(F.col("_held"), F.col("_gain"))).alias("portfolio_return"),
        F.avg("_gain").alias("market_return"),
    )
    # one row a month: a single window holds the whole history
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    first_day = F.make_date(F.floor(F.col("month") / 12).cast("int"), (F.col("month") % 12 + 1).cast("int"), F.lit(1))
    return months.select(
        first_day.alias("month"), "eligible", "held", "portfolio_return", "market_return",
        (100 * F.product(1 + F.col("portfolio_return") / 100).over(so_far)).alias("portfolio_value"),
    )
