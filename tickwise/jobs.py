"""Named jobs over a folder of stored tables.

Each function takes a SparkSession and the folder that holds the Parquet
tables (``price_rows``, ``listings``, ``trading_calendar``) and returns a
lazy DataFrame with the job's result.  They are thin compositions of the
operators: clean -> fill -> returns -> statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import analytics, cleaning, listings, metrics, returns, risk, series, splits, validation, versions
from tickwise.sources.price_lines import price_line_columns
from tickwise.sources.tables import load_actions, load_calendar, load_listings, load_price_rows, table_path

FILL_COLUMNS = list(series.FILL_COLUMNS)


# -- shared stages -------------------------------------------------------------

def price_lines(spark: SparkSession, folder: str) -> DataFrame:
    return load_price_rows(spark, folder)


def cleaned(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_prices(price_lines(spark, folder))


def filled(spark: SparkSession, folder: str, leading: str = "drop", previous_row_close: bool = False) -> DataFrame:
    return series.fill_close(cleaned(spark, folder), leading=leading, previous_row_close=previous_row_close)


def with_returns(spark: SparkSession, folder: str) -> DataFrame:
    return returns.daily_return(filled(spark, folder))


def with_returns_and_value(spark: SparkSession, folder: str) -> DataFrame:
    return returns.traded_value(with_returns(spark, folder))


def deduped_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted lines, one copy per file line, with their delivery columns."""
    lines = validation.dedupe_price_lines(price_lines(spark, folder))
    return cleaning.clean_prices(lines, keep=("source_file", "line_no", "received_at", "exchange"))


def current_listings(spark: SparkSession, folder: str) -> DataFrame:
    return listings.listing_current(load_listings(spark, folder))


def rows_with_listing(spark: SparkSession, folder: str) -> DataFrame:
    rows = with_returns_and_value(spark, folder)
    return listings.attach_listing(rows, current_listings(spark, folder))


# -- reading and cleaning ---------------------------------------------------

def read_price_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered lines with the four price fields picked by name, as exact text."""
    return price_line_columns(price_lines(spark, folder))


def clean_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Typed price rows with a usable date and ticker; repeats stay."""
    return cleaned(spark, folder)


def rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dropped by cleaning, with their raw date and ticker text and the reason."""
    return cleaning.rejected_rows(price_lines(spark, folder))


def rejected_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Lines read, rejected and kept."""
    return cleaning.rejected_row_count(price_lines(spark, folder))


# -- filling ------------------------------------------------------------------

def fill_close(spark: SparkSession, folder: str) -> DataFrame:
    """Closes carried forward over gaps; rows before a ticker's first close dropped."""
    return filled(spark, folder).select(*FILL_COLUMNS)


def fill_close_keep_leading(spark: SparkSession, folder: str) -> DataFrame:
    """Closes carried forward over gaps; rows before a ticker's first close kept with NULLs."""
    return filled(spark, folder, leading="keep").select(*FILL_COLUMNS)


def asof_last_close(spark: SparkSession, folder: str) -> DataFrame:
    """For each unpriced row, the nearest earlier priced row of its ticker and its age."""
    rows = filled(spark, folder).where(F.col("close").isNull())
    return rows.select(
        "ticker",
        "date",
        "volume",
        F.col("prev_date").alias("matched_date"),
        F.col("prev_close").alias("matched_close"),
        F.datediff("date", "prev_date").alias("age_days"),
    )


# -- returns and value --------------------------------------------------------

def daily_return(spark: SparkSession, folder: str) -> DataFrame:
    """Percent return of every filled row against its previous known close."""
    return with_returns(spark, folder).select("ticker", "date", "final_close", "prev_close", "daily_return")


def traded_value(spark: SparkSession, folder: str) -> DataFrame:
    """Filled close times volume for every filled row."""
    return returns.traded_value(filled(spark, folder)).select(
        "ticker", "date", "final_close", "volume", "traded_value"
    )


def average_daily_return(spark: SparkSession, folder: str) -> DataFrame:
    """Equal-weighted mean daily return across tickers per date."""
    return metrics.average_daily_return(with_returns(spark, folder))


def latest_average_returns(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 latest dates of the average daily return, newest first."""
    return metrics.latest_average_returns(average_daily_return(spark, folder), 20)


def average_traded_value(spark: SparkSession, folder: str) -> DataFrame:
    """Mean traded value per ticker, ranked from most to least traded."""
    return metrics.average_traded_value(returns.traded_value(filled(spark, folder)))


def most_traded(spark: SparkSession, folder: str) -> DataFrame:
    """The ticker with the highest mean traded value."""
    return metrics.most_traded(returns.traded_value(filled(spark, folder)))


def volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Daily and annualized deviation of daily returns per ticker, ranked."""
    return metrics.volatility(with_returns(spark, folder))


def most_volatile(spark: SparkSession, folder: str) -> DataFrame:
    """The ticker with the highest annualized deviation of daily returns."""
    return metrics.most_volatile(with_returns(spark, folder))


def period_return_previous_row(spark: SparkSession, folder: str) -> DataFrame:
    """Filled close against the raw close of the previous filled row (one-row horizon)."""
    return returns.period_return_previous_row(filled(spark, folder, previous_row_close=True)).select("ticker", "date", "period_return")


def period_return_30_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return over 30 rows of each ticker's filled history."""
    return returns.period_return_rows(filled(spark, folder), 30).select("ticker", "date", "period_return")


def period_return_30_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return against the last filled close at least 30 calendar days earlier."""
    return returns.period_return_days(filled(spark, folder), 30).select("ticker", "date", "period_return")


def top_period_returns(spark: SparkSession, folder: str) -> DataFrame:
    """The three (ticker, date) rows with the highest one-row period return."""
    return metrics.top_period_returns(returns.period_return_previous_row(filled(spark, folder, previous_row_close=True)), 3)


# -- validation ------------------------------------------------------------------

def price_quality_by_exchange(spark: SparkSession, folder: str) -> DataFrame:
    """Per venue: lines read and rejected, missing and zero closes, missing volumes, tickers, dates."""
    return validation.price_quality_by_exchange(price_lines(spark, folder))


def close_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Close texts present but unusable as prices, with line and venue counts."""
    return validation.close_parse_failures(price_lines(spark, folder))


def date_parse_failures_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per file, lines whose date text is present but unreadable."""
    return validation.date_parse_failures_by_file(price_lines(spark, folder))


def duplicate_price_keys(spark: SparkSession, folder: str) -> DataFrame:
    """(ticker, date) keys on more than one cleaned line."""
    return validation.duplicate_price_keys(cleaned(spark, folder))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """File lines loaded more than once."""
    return validation.repeated_lines(price_lines(spark, folder))


def dedupe_price_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One copy of every delivered file line."""
    return validation.dedupe_price_lines(price_lines(spark, folder))


def late_lines(spark: SparkSession, folder: str, max_days: int = 3) -> DataFrame:
    """Accepted lines delivered more than ``max_days`` days after their trading date."""
    return validation.late_lines(deduped_clean(spark, folder), max_days)


def ohlc_inconsistencies(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted lines whose open, high, low and close contradict each other."""
    # copies contradict themselves alike, so only the few reported lines need to be told apart
    return validation.dedupe_price_lines(validation.ohlc_inconsistencies(price_lines(spark, folder)))


def restated_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Keys delivered with differing closes: first and last close and the change."""
    return validation.restated_price_changes(deduped_clean(spark, folder))


def off_calendar_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted lines dated on a day their venue does not trade."""
    clean = cleaning.clean_prices(price_lines(spark, folder), keep=("source_file", "line_no", "exchange"))
    return listings.off_calendar_lines(clean, load_calendar(spark, folder))


def calendar_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions missing from each (exchange, ticker) series between its first and last date."""
    clean = cleaning.clean_prices(price_lines(spark, folder), keep=("exchange",))
    return listings.calendar_gaps(clean, load_calendar(spark, folder))


def fill_run_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker: filled rows, carried-forward rows, longest stale run, rows dropped."""
    return analytics.fill_run_lengths(filled(spark, folder, leading="keep"))


# -- listings -------------------------------------------------------------------

def listing_current(spark: SparkSession, folder: str) -> DataFrame:
    """The latest version of every listing."""
    return current_listings(spark, folder)


def ticker_reuse(spark: SparkSession, folder: str) -> DataFrame:
    """(exchange, ticker) pairs held by more than one listing."""
    return listings.ticker_reuse(current_listings(spark, folder))


def prices_with_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Every filled row with its return, traded value and the listing in force on its date."""
    return rows_with_listing(spark, folder).select(
        "ticker", "date", "final_close", "daily_return", "traded_value", "listing_id", "exchange", "sector"
    )


def average_daily_return_by_exchange(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily return and distinct tickers per venue and date."""
    return analytics.average_return_by(rows_with_listing(spark, folder), "exchange")


def average_daily_return_by_sector(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily return and distinct tickers per sector and date."""
    return analytics.average_return_by(rows_with_listing(spark, folder), "sector")


def traded_value_by_exchange(spark: SparkSession, folder: str) -> DataFrame:
    """Total traded value and priced rows per venue and date."""
    return analytics.traded_value_by_exchange(rows_with_listing(spark, folder))


def most_volatile_by_exchange(spark: SparkSession, folder: str) -> DataFrame:
    """The most volatile ticker of every venue."""
    return analytics.most_volatile_by_exchange(rows_with_listing(spark, folder))


def period_return_30_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return over 30 trading sessions of the row's venue."""
    return returns.period_return_sessions(
        filled(spark, folder), current_listings(spark, folder), load_calendar(spark, folder), 30
    )


# -- analytics --------------------------------------------------------------------

def volatility_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker and year: return count and deviations."""
    return analytics.volatility_by_year(with_returns(spark, folder))


def rolling_volatility_30_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Annualized deviation of returns over each row's last 30 rows."""
    return analytics.rolling_volatility(with_returns(spark, folder), 30)


def monthly_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Month-end to month-end returns per ticker."""
    return analytics.monthly_returns(filled(spark, folder))


def yearly_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Year-end to year-end returns per ticker."""
    return analytics.yearly_returns(filled(spark, folder))


def max_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Largest fall from a running peak per ticker."""
    return analytics.max_drawdown(filled(spark, folder))


def top_daily_gainers(spark: SparkSession, folder: str) -> DataFrame:
    """The three best daily returns of every date."""
    return analytics.top_daily_gainers(with_returns(spark, folder), 3)


def most_traded_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """The most traded ticker of every year."""
    return analytics.most_traded_by_year(returns.traded_value(filled(spark, folder)))


def market_beta(spark: SparkSession, folder: str) -> DataFrame:
    """Slope of each ticker's daily return on the market's average return."""
    rows = with_returns(spark, folder)
    return analytics.market_beta(rows, metrics.average_daily_return(rows))


def ewma_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Exponentially weighted volatility (decay 0.94), annualized, row by row."""
    return analytics.ewma_volatility(with_returns(spark, folder), 0.94)


def cross_sectional_dispersion(spark: SparkSession, folder: str) -> DataFrame:
    """Per date: mean and spread of daily returns across tickers."""
    return analytics.cross_sectional_dispersion(with_returns(spark, folder))


def approx_median_daily_return(spark: SparkSession, folder: str) -> DataFrame:
    """Per date: approximate median daily return with a small rank error."""
    return analytics.approx_median_daily_return(with_returns(spark, folder))


def approx_distinct_tickers_per_date(spark: SparkSession, folder: str) -> DataFrame:
    """Per date: approximate number of distinct tickers with an accepted line."""
    return analytics.approx_distinct_tickers(cleaned(spark, folder))


# -- publishing and the whole job ---------------------------------------------

def _publish_one(spark: SparkSession, folder: str, table, frame: DataFrame) -> DataFrame:
    from tickwise.plans import locations
    from tickwise.plans import publish as pub

    root = locations.results_root(spark, folder)
    database = locations.database_for(folder)
    return pub.publish(spark, frame, root, database, table).select(*table.columns)


def publish_average_daily_return(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the average daily return partitioned by year; the table read back."""
    from tickwise.plans import publish as pub

    frame = pub.with_year(metrics.average_daily_return(with_returns(spark, folder)))
    return _publish_one(spark, folder, pub.AVERAGE_DAILY_RETURN, frame)


def publish_average_traded_value(spark: SparkSession, folder: str) -> DataFrame:
    """Publish mean traded value per ticker partitioned by ticker initial; read back."""
    from tickwise.plans import publish as pub

    means = returns.traded_value(filled(spark, folder)).groupBy("ticker").agg(
        F.avg("traded_value").alias("average_traded_value")
    )
    return _publish_one(spark, folder, pub.AVERAGE_TRADED_VALUE, pub.with_ticker_initial(means))


def publish_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Publish daily and annualized deviations per ticker partitioned by initial; read back."""
    from tickwise.plans import publish as pub

    dev = metrics.return_deviation(with_returns(spark, folder), ["ticker"])
    return _publish_one(spark, folder, pub.VOLATILITY, pub.with_ticker_initial(dev))


def publish_period_return(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the one-row period return partitioned by year, month and day; read back."""
    from tickwise.plans import publish as pub

    rows = returns.period_return_previous_row(filled(spark, folder, previous_row_close=True)).select("ticker", "date", "period_return")
    return _publish_one(spark, folder, pub.PERIOD_RETURN, pub.with_date_parts(rows))


def _run_job(spark: SparkSession, folder: str):
    from tickwise.plans import locations
    from tickwise.plans.daily_job import run_daily_price_job

    return run_daily_price_job(
        spark, price_lines(spark, folder), locations.results_root(spark, folder), locations.database_for(folder)
    )


def daily_price_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole job and return (table_name, row_count) of the published tables."""
    return _run_job(spark, folder).tables


def rerun_daily_price_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole job over whatever an earlier run left; same result as a clean run."""
    return _run_job(spark, folder).tables


def register_result_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Register the four result folders as catalog tables (idempotent); their layouts."""
    from tickwise.plans import locations
    from tickwise.plans import publish as pub

    _run_job(spark, folder)
    root = locations.results_root(spark, folder)
    database = locations.database_for(folder)
    rows = []
    for table in pub.RESULT_TABLES:
        pub.register_table(spark, database, table, f"{root}/{table.name}")
        data, parts = pub.describe_layout(spark, database, table)
        rows.append((table.name, data, parts))
    return spark.createDataFrame(
        rows, "table_name string, data_columns array<string>, partition_columns array<string>"
    )


def sync_result_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """After a rewrite, the catalog partitions of each result table."""
    from tickwise.plans import locations
    from tickwise.plans import publish as pub

    _run_job(spark, folder)
    database = locations.database_for(folder)
    out = None
    for table in pub.RESULT_TABLES:
        part = pub.list_partitions(spark, database, table)
        out = part if out is None else out.unionByName(part)
    return out


def refresh_result_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the result tables as of the month before the latest delivery, then bring them up to date.

    Returns each partition with its rows and whether it changed.  The tables
    have a folder and database of their own, beside those of the daily job.
    """
    from tickwise.plans import locations, refresh
    from tickwise.plans.daily_job import run_daily_price_job

    root, database = f"{locations.results_root(spark, folder)}/refreshed", f"{locations.database_for(folder)}_refreshed"
    lines = price_lines(spark, folder)
    earlier, _ = refresh.split_by_latest_month(lines)
    run_daily_price_job(spark, earlier, root, database)
    return refresh.refresh_result_tables(spark, lines, root, database)


def query_published_year(spark: SparkSession, folder: str, year: int = 2024) -> DataFrame:
    """Rows of the published average_daily_return for one year, reading one partition."""
    table = publish_average_daily_return(spark, folder)
    return table.where(F.col("year") == F.lit(year))


# -- listings with their splits ---------------------------------------------------

def ticker_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Misspelt tickers of price lines and the listed ticker each stands for."""
    return splits.ticker_repairs(price_lines(spark, folder), current_listings(spark, folder))


def adjusted_daily_return(spark: SparkSession, folder: str) -> DataFrame:
    """Daily returns with declared splits divided out."""
    return splits.adjusted_daily_return(
        filled(spark, folder), current_listings(spark, folder), load_actions(spark, folder)
    )


def _price_history(spark: SparkSession, folder: str) -> DataFrame:
    placed = splits.lines_with_listing(price_lines(spark, folder), current_listings(spark, folder))
    return splits.price_history(placed, load_actions(spark, folder))


def adjusted_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Publish one split-adjusted price per listing and date, and the lines set aside; the history read back."""
    from tickwise.plans import publish as pub

    placed = splits.lines_with_listing(price_lines(spark, folder), current_listings(spark, folder))
    _publish_one(spark, folder, pub.LINES_SET_ASIDE, placed.where("reason is not null"))
    history = splits.price_history(placed, load_actions(spark, folder))
    return _publish_one(spark, folder, pub.PRICE_HISTORY, history).select(*history.columns)


def exchange_index(spark: SparkSession, folder: str) -> DataFrame:
    """Daily equal-weighted price index of each venue from adjusted closes."""
    return splits.exchange_index(_price_history(spark, folder))


def split_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Declared splits against what prices did, and split-like moves that nobody declared."""
    return splits.split_reconciliation(
        _price_history(spark, folder), load_actions(spark, folder), load_calendar(spark, folder)
    )


def momentum_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly returns of past winners against all listings."""
    from tickwise.plans.locations import saved

    return splits.momentum_backtest(saved(splits.month_closes(_price_history(spark, folder)), "month-closes"))


# -- past versions of prices --------------------------------------------------------

def price_history_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every value each ticker and date ever had and when it was valid; the table read back."""
    from tickwise.plans import publish as pub
    from tickwise.plans.keyed_table import accepted_versions

    found = versions.price_versions(accepted_versions(price_lines(spark, folder)))
    return _publish_one(spark, folder, pub.PRICE_VERSIONS, pub.with_year(found)).drop("year")


def average_return_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Each date's average return as known that evening beside today's value."""
    return versions.average_return_revisions(price_history_as_known(spark, folder))


# -- risk and common movement ---------------------------------------------------------

def suspect_closes(spark: SparkSession, folder: str) -> DataFrame:
    """Closes far off the running median of their neighbours."""
    return risk.suspect_closes(_price_history(spark, folder))


def volatility_regimes(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of steady volatility in each listing's history."""
    return risk.volatility_regimes(_price_history(spark, folder))


def value_at_risk_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Daily loss limit of each venue's market and the losses that exceeded it."""
    return risk.value_at_risk_backtest(_price_history(spark, folder))


def peak_suspensions(spark: SparkSession, folder: str) -> DataFrame:
    """The most listings of each venue that were suspended at the same time, and when."""
    return risk.peak_suspensions(_price_history(spark, folder), load_calendar(spark, folder))


def volatility_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast of each listing's volatility for the coming month, with what followed."""
    from tickwise.plans.locations import saved

    return risk.volatility_forecast(saved(risk.monthly_volatility(_price_history(spark, folder)), "month-volatility"))


def volatility_forecast_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Mean error of the volatility forecasts beside that of the previous month's volatility."""
    return risk.forecast_errors(volatility_forecast(spark, folder))


def recurring_price_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """For each listing, the 60-day pattern that came closest to one of another listing of its venue."""
    from tickwise.operators import pairs

    return pairs.recurring_price_patterns(_price_history(spark, folder))


def correlation_tree(spark: SparkSession, folder: str) -> DataFrame:
    """The few correlations of each venue that hold its tickers together."""
    from tickwise.operators import pairs

    return pairs.correlation_tree(return_correlation_pairs(spark, folder))


def mean_reverting_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Listings of one sector whose prices drift apart only for a time."""
    from tickwise.operators import pairs
    from tickwise.plans.locations import saved

    sectors = current_listings(spark, folder).select("listing_id", "sector")
    return pairs.mean_reverting_pairs(saved(_price_history(spark, folder).join(sectors, "listing_id"), "sector-prices"))


def return_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Common factors of daily returns and each listing's loading."""
    from tickwise.operators import factors

    return factors.return_factors(_price_history(spark, folder))


def return_quantiles_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Publish one summary of returns a month and answer all periods from them."""
    from tickwise.operators import quantiles
    from tickwise.plans import publish as pub

    summaries = quantiles.month_summaries(with_returns(spark, folder)).withColumn("year", F.year("month"))
    return quantiles.return_quantiles(_publish_one(spark, folder, pub.RETURN_SUMMARIES, summaries))


def issuer_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Listings that belong to one company under changed or slightly different names."""
    from tickwise.operators import issuers

    return issuers.issuer_groups(load_listings(spark, folder))


# -- keyed table, incremental loads and streams ---------------------------------

def _state_root(spark: SparkSession, folder: str, name: str) -> str:
    """The job's state for this folder; a new one if price files were replaced."""
    from tickwise.plans import locations
    from tickwise.plans.state import state_for

    prices = table_path(folder, "price_rows*")
    return state_for(spark, f"{locations.results_root(spark, folder)}/{name}", prices)


def merge_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all accepted lines into the keyed (ticker, date) table; the table read back."""
    from tickwise.plans import keyed_table

    path = f"{_state_root(spark, folder, 'merged_prices')}/lines"
    keyed_table.upsert_changed_prices(spark, path, price_lines(spark, folder))
    return keyed_table.read_keyed_prices(spark, path)


def incremental_price_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load files not loaded before into the clean price table; the table read back."""
    from tickwise.plans import incremental

    root = _state_root(spark, folder, "loaded_prices")
    incremental.load_new_files(spark, price_lines(spark, folder), root)
    return incremental.loaded_prices(spark, root)


def _run_stream(query) -> None:
    query.awaitTermination()


def streaming_fill_close(spark: SparkSession, folder: str) -> DataFrame:
    """Fill kept current by a stream of price files; the fill table read back."""
    from tickwise.streaming.prices import FillState, price_line_stream

    state = FillState(_state_root(spark, folder, "stream_fill"))
    _run_stream(state.start(price_line_stream(spark, folder)))
    return state.filled(spark)


def streaming_average_daily_return(spark: SparkSession, folder: str) -> DataFrame:
    """Average daily return kept current by a stream of price files, late lines revising dates."""
    from tickwise.streaming.prices import FillState, price_line_stream

    state = FillState(_state_root(spark, folder, "stream_average"))
    _run_stream(state.start(price_line_stream(spark, folder)))
    return state.average_daily_return(spark)


def streaming_rejected_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running counts of lines read, rejected and kept over a stream of price files."""
    from tickwise.streaming.prices import RejectedCounts, price_line_stream

    counts = RejectedCounts(_state_root(spark, folder, "stream_counts"))
    _run_stream(counts.start(price_line_stream(spark, folder)))
    return counts.counts(spark)


def streaming_merge_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed price table upserted by every micro-batch of a stream of price files."""
    from tickwise.plans import keyed_table
    from tickwise.streaming.prices import MergedPrices, price_line_stream

    merged = MergedPrices(_state_root(spark, folder, "stream_merged_prices"))
    _run_stream(merged.start(price_line_stream(spark, folder)))
    return keyed_table.read_keyed_prices(spark, merged.table)


def return_clusters(spark: SparkSession, folder: str, k: int = 8) -> DataFrame:
    """Tickers grouped by k-means over statistics of their daily returns."""
    from tickwise.operators import clusters

    rows = with_returns(spark, folder)
    features = clusters.return_features(rows, metrics.average_daily_return(rows))
    return clusters.cluster_tickers(features, k=k)


def return_correlation_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of daily returns for ticker pairs of a venue with at least 60 common dates."""
    from tickwise.operators import correlation

    return correlation.return_correlation_pairs(rows_with_listing(spark, folder), min_common=60)


def split_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Likely unadjusted splits: one-session moves to about 1/2, 1/3, 1/4, 1/5, 1/10 or as many times the close."""
    return analytics.split_candidates(filled(spark, folder), current_listings(spark, folder), load_calendar(spark, folder))


def price_coverage_by_ticker(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker: cleaned lines, priced lines, distinct dates and first and last date."""
    return validation.price_coverage_by_ticker(cleaned(spark, folder))
