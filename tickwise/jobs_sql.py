"""Expected results of the jobs in :mod:`tickwise.jobs`, stated in DuckDB SQL.

Each constant states in plain SQL what one job returns, over views named
``price_rows``, ``listings`` and ``trading_calendar``.  The test suite runs
them in DuckDB and compares the results with the Spark jobs.  They are
written independently of the Spark plans: one window over the whole series
instead of month buckets, DuckDB's own date and number parsing.
"""

# Parsed but unfiltered price lines: the cleaning rule in SQL.
TYPED_PRICE_LINES_CTE = r"""
typed AS (
  SELECT source_file, line_no, received_at, exchange,
         date AS date_text, ticker AS ticker_text, close AS close_text, open AS open_text,
         high AS high_text, low AS low_text, volume AS volume_text,
         CASE WHEN regexp_full_match(regexp_extract(date, '^\s*(\S*)', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(regexp_extract(date, '^\s*(\S*)', 1), '%m/%d/%Y') AS DATE) END AS date,
         CASE WHEN ticker <> '' THEN ticker END AS ticker,
         CASE WHEN isfinite(TRY_CAST(regexp_extract(close, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE))
              THEN TRY_CAST(regexp_extract(close, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END AS close,
         CASE WHEN isfinite(TRY_CAST(regexp_extract(volume, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE))
              THEN TRY_CAST(regexp_extract(volume, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END AS volume
  FROM price_rows
)"""

CLEAN_CTE = TYPED_PRICE_LINES_CTE + r""",
clean AS (SELECT * FROM typed WHERE date IS NOT NULL AND ticker IS NOT NULL)"""

# Every clean row with its previous priced row; leading rows still present.
FILLED_ALL_CTE = CLEAN_CTE + r""",
filled_all AS (
  SELECT ticker, date, close, volume,
         last_value(CASE WHEN close IS NOT NULL THEN date END IGNORE NULLS) OVER w AS prev_date,
         last_value(close IGNORE NULLS) OVER w AS prev_close,
         coalesce(close, last_value(close IGNORE NULLS) OVER w) AS final_close
  FROM clean
  WINDOW w AS (PARTITION BY ticker ORDER BY date, close ASC NULLS LAST, volume ASC NULLS FIRST
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)"""

RETURNS_CTE = FILLED_ALL_CTE + r""",
filled AS (SELECT * FROM filled_all WHERE final_close IS NOT NULL),
returns AS (
  SELECT *, (final_close - prev_close) * (100.0 / nullif(prev_close, 0)) AS daily_return,
         final_close * volume AS traded_value
  FROM filled
)"""

CLEAN_PRICES = "WITH " + CLEAN_CTE + "\nSELECT date, ticker, close, volume FROM clean"

READ_PRICE_LINES = "SELECT source_file, line_no, date, ticker, close, volume FROM price_rows"

REJECTED_ROWS = "WITH " + TYPED_PRICE_LINES_CTE + r"""
SELECT source_file, line_no, date_text, ticker_text,
       CASE WHEN date IS NULL AND ticker IS NULL THEN 'both' WHEN date IS NULL THEN 'date' ELSE 'ticker' END AS reason
FROM typed WHERE date IS NULL OR ticker IS NULL"""

REJECTED_ROW_COUNT = "WITH " + TYPED_PRICE_LINES_CTE + r"""
SELECT CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE date IS NULL OR ticker IS NULL) AS BIGINT) AS rejected,
       CAST(count(*) FILTER (WHERE date IS NOT NULL AND ticker IS NOT NULL) AS BIGINT) AS clean
FROM typed"""

FILL_CLOSE = "WITH " + FILLED_ALL_CTE + r"""
SELECT ticker, date, close, volume, prev_date, prev_close, final_close FROM filled_all WHERE final_close IS NOT NULL"""

FILL_CLOSE_KEEP_LEADING = "WITH " + FILLED_ALL_CTE + r"""
SELECT ticker, date, close, volume, prev_date, prev_close, final_close FROM filled_all"""

ASOF_LAST_CLOSE = "WITH " + RETURNS_CTE + r"""
SELECT ticker, date, volume, prev_date AS matched_date, prev_close AS matched_close,
       CAST(date - prev_date AS INTEGER) AS age_days
FROM filled WHERE close IS NULL"""

DAILY_RETURN = "WITH " + RETURNS_CTE + r"""
SELECT ticker, date, final_close, prev_close, daily_return FROM returns"""

TRADED_VALUE = "WITH " + RETURNS_CTE + r"""
SELECT ticker, date, final_close, volume, traded_value FROM returns"""

AVERAGE_DAILY_RETURN = "WITH " + RETURNS_CTE + r"""
SELECT date, avg(daily_return) AS average_return FROM returns GROUP BY date"""

LATEST_AVERAGE_RETURNS = "WITH " + RETURNS_CTE + r""",
averages AS (SELECT date, avg(daily_return) AS average_return FROM returns GROUP BY date)
SELECT CAST(row_number() OVER (ORDER BY date DESC) AS INTEGER) AS rank, date, average_return
FROM averages ORDER BY date DESC LIMIT 20"""

AVERAGE_TRADED_VALUE = "WITH " + RETURNS_CTE + r""",
means AS (SELECT ticker, avg(traded_value) AS average_traded_value FROM returns GROUP BY ticker)
SELECT ticker, average_traded_value,
       CAST(row_number() OVER (ORDER BY average_traded_value DESC NULLS LAST, ticker) AS BIGINT) AS rank
FROM means"""

MOST_TRADED = "WITH " + RETURNS_CTE + r""",
means AS (SELECT ticker, avg(traded_value) AS average_traded_value FROM returns GROUP BY ticker)
SELECT ticker, average_traded_value FROM means
ORDER BY average_traded_value DESC NULLS LAST, ticker LIMIT 1"""

VOLATILITY = "WITH " + RETURNS_CTE + r""",
dev AS (SELECT ticker, stddev_samp(daily_return) AS daily_std, stddev_samp(daily_return) * sqrt(252) AS annualized_std
        FROM returns GROUP BY ticker)
SELECT ticker, daily_std, annualized_std,
       CAST(row_number() OVER (ORDER BY annualized_std DESC NULLS LAST, ticker) AS BIGINT) AS rank
FROM dev"""

MOST_VOLATILE = "WITH " + RETURNS_CTE + r""",
dev AS (SELECT ticker, stddev_samp(daily_return) AS daily_std, stddev_samp(daily_return) * sqrt(252) AS annualized_std
        FROM returns GROUP BY ticker)
SELECT ticker, daily_std, annualized_std FROM dev ORDER BY annualized_std DESC NULLS LAST, ticker LIMIT 1"""

# Base is the raw close of the previous filled row.
PERIOD_RETURN_PREVIOUS_ROW_CTE = RETURNS_CTE + r""",
coded AS (
  SELECT ticker, date,
         (final_close - lag(close) OVER w) * (100.0 / nullif(lag(close) OVER w, 0)) AS period_return
  FROM filled
  WINDOW w AS (PARTITION BY ticker ORDER BY date, close ASC NULLS LAST, volume ASC NULLS FIRST)
)"""

PERIOD_RETURN_PREVIOUS_ROW = "WITH " + PERIOD_RETURN_PREVIOUS_ROW_CTE + "\nSELECT ticker, date, period_return FROM coded"

PERIOD_RETURN_30_ROWS = "WITH " + RETURNS_CTE + r"""
SELECT ticker, date,
       (final_close - lag(final_close, 30) OVER w) * (100.0 / nullif(lag(final_close, 30) OVER w, 0)) AS period_return
FROM filled
WINDOW w AS (PARTITION BY ticker ORDER BY date, close ASC NULLS LAST, volume ASC NULLS FIRST)"""

# Written with DuckDB's ASOF JOIN against the last close of each date.
PERIOD_RETURN_30_DAYS = "WITH " + RETURNS_CTE + r""",
ordered AS (
  SELECT ticker, date, final_close,
         row_number() OVER (PARTITION BY ticker, date ORDER BY close DESC NULLS FIRST, volume DESC NULLS LAST) AS from_end
  FROM filled
),
day_close AS (SELECT ticker, date, final_close AS day_close FROM ordered WHERE from_end = 1),
probes AS (SELECT f.ticker, f.date, f.final_close, f.date - 30 AS target FROM filled f)
SELECT p.ticker, p.date, (p.final_close - d.day_close) * (100.0 / nullif(d.day_close, 0)) AS period_return
FROM probes p ASOF LEFT JOIN day_close d ON p.ticker = d.ticker AND p.target >= d.date"""

TOP_PERIOD_RETURNS = "WITH " + PERIOD_RETURN_PREVIOUS_ROW_CTE + r"""
SELECT CAST(row_number() OVER (ORDER BY period_return DESC NULLS LAST, ticker, date) AS INTEGER) AS rank,
       ticker, date, period_return
FROM coded ORDER BY period_return DESC NULLS LAST, ticker, date LIMIT 3"""


def _number(text: str) -> str:
    """The cleaning number rule in DuckDB SQL for one text column."""
    core = (
        f"TRY_CAST(regexp_extract({text}, "
        r"'^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)"
    )
    return f"CASE WHEN isfinite({core}) THEN {core} END"


# The same typed lines, computed from one copy of each file line.
DEDUP_TYPED_CTE = (
    "dedup AS (SELECT DISTINCT * FROM price_rows),\n"
    + TYPED_PRICE_LINES_CTE.strip().replace("FROM price_rows", "FROM dedup")
    + f""",
dclean AS (
  SELECT *, {_number('open_text')} AS open, {_number('high_text')} AS high, {_number('low_text')} AS low
  FROM typed WHERE date IS NOT NULL AND ticker IS NOT NULL
)"""
)

# Filled rows in the order the fill saw them, ties broken by the previous close.
ORDERED_CTE = RETURNS_CTE + r""",
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date, close ASC NULLS LAST, volume ASC NULLS FIRST,
                                                       prev_date ASC NULLS FIRST, prev_close ASC NULLS FIRST) AS pos
  FROM returns
)"""

PRICE_QUALITY_BY_EXCHANGE = "WITH " + TYPED_PRICE_LINES_CTE + r"""
SELECT exchange,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE date IS NULL OR ticker IS NULL) AS BIGINT) AS rejected,
       CAST(count(*) FILTER (WHERE date IS NOT NULL AND ticker IS NOT NULL AND close IS NULL) AS BIGINT) AS missing_close,
       CAST(count(*) FILTER (WHERE date IS NOT NULL AND ticker IS NOT NULL AND close = 0) AS BIGINT) AS zero_close,
       CAST(count(*) FILTER (WHERE date IS NOT NULL AND ticker IS NOT NULL AND volume IS NULL) AS BIGINT) AS null_volume,
       CAST(count(DISTINCT ticker) FILTER (WHERE date IS NOT NULL AND ticker IS NOT NULL) AS BIGINT) AS tickers,
       min(date) FILTER (WHERE date IS NOT NULL AND ticker IS NOT NULL) AS first_date,
       max(date) FILTER (WHERE date IS NOT NULL AND ticker IS NOT NULL) AS last_date
FROM typed GROUP BY exchange"""

CLOSE_PARSE_FAILURES = "WITH " + TYPED_PRICE_LINES_CTE + r"""
SELECT close_text, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT exchange) AS BIGINT) AS exchanges
FROM typed WHERE close_text IS NOT NULL AND close IS NULL GROUP BY close_text"""

DATE_PARSE_FAILURES_BY_FILE = "WITH " + TYPED_PRICE_LINES_CTE + r"""
SELECT source_file, min(exchange) AS exchange, CAST(count(*) AS BIGINT) AS failed_lines,
       min(date_text) AS min_text, max(date_text) AS max_text
FROM typed WHERE date_text IS NOT NULL AND date_text <> '' AND date IS NULL GROUP BY source_file"""

DUPLICATE_PRICE_KEYS = "WITH " + CLEAN_CTE + r"""
SELECT ticker, date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT close) AS BIGINT) AS distinct_closes, CAST(count(DISTINCT volume) AS BIGINT) AS distinct_volumes
FROM clean GROUP BY ticker, date HAVING count(*) > 1"""

REPEATED_LINES = r"""
SELECT source_file, line_no, CAST(count(*) AS BIGINT) AS copies
FROM price_rows GROUP BY source_file, line_no HAVING count(*) > 1"""

DEDUPE_PRICE_LINES = "SELECT DISTINCT * FROM price_rows"

LATE_LINES = "WITH " + DEDUP_TYPED_CTE + r"""
SELECT source_file, line_no, exchange, ticker, date, received_at,
       CAST(CAST(received_at AS DATE) - date AS INTEGER) AS lateness_days
FROM dclean WHERE CAST(received_at AS DATE) - date > 3"""

OHLC_INCONSISTENCIES = "WITH " + DEDUP_TYPED_CTE + r"""
SELECT source_file, line_no, ticker, date, open, high, low, close
FROM dclean
WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
  AND (low > high OR open < low OR open > high OR close < low OR close > high)"""

RESTATED_PRICE_CHANGES = "WITH " + DEDUP_TYPED_CTE + r""",
versions AS (
  SELECT ticker, date, close,
         row_number() OVER (PARTITION BY ticker, date ORDER BY received_at, source_file, line_no) AS from_start,
         row_number() OVER (PARTITION BY ticker, date ORDER BY received_at DESC, source_file DESC, line_no DESC) AS from_end,
         count(*) OVER (PARTITION BY ticker, date) AS versions,
         count(DISTINCT close) OVER (PARTITION BY ticker, date) AS closes
  FROM dclean WHERE close IS NOT NULL
)
SELECT f.ticker, f.date, CAST(f.versions AS BIGINT) AS versions, f.close AS first_close, l.close AS last_close,
       (l.close - f.close) * (100.0 / nullif(f.close, 0)) AS change_pct
FROM versions f JOIN versions l ON f.ticker = l.ticker AND f.date = l.date AND l.from_end = 1
WHERE f.from_start = 1 AND f.closes > 1"""

OFF_CALENDAR_LINES = "WITH " + CLEAN_CTE + r"""
SELECT c.source_file, c.line_no, c.exchange, c.ticker, c.date,
       CASE WHEN t.cal_date IS NOT NULL THEN 'holiday'
            WHEN dayofweek(c.date) IN (0, 6) THEN 'weekend' ELSE 'outside' END AS reason
FROM clean c LEFT JOIN trading_calendar t ON t.exchange = c.exchange AND t.cal_date = c.date
WHERE t.is_session IS DISTINCT FROM TRUE"""

CALENDAR_GAPS = "WITH " + CLEAN_CTE + r""",
series AS (SELECT exchange, ticker, min(date) AS first_date, max(date) AS last_date FROM clean GROUP BY exchange, ticker),
seen AS (SELECT DISTINCT exchange, ticker, date FROM clean)
SELECT s.exchange, s.ticker, t.cal_date AS session_date
FROM series s JOIN trading_calendar t
  ON t.exchange = s.exchange AND t.is_session AND t.cal_date > s.first_date AND t.cal_date < s.last_date
WHERE NOT EXISTS (SELECT 1 FROM seen x WHERE x.exchange = s.exchange AND x.ticker = s.ticker AND x.date = t.cal_date)"""

FILL_RUN_LENGTHS = "WITH " + FILLED_ALL_CTE + r""",
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date, close ASC NULLS LAST, volume ASC NULLS FIRST,
                                                       prev_date ASC NULLS FIRST, prev_close ASC NULLS FIRST) AS pos,
         close IS NULL AND final_close IS NOT NULL AS is_filled
  FROM filled_all
),
islands AS (
  SELECT ticker, pos - row_number() OVER (PARTITION BY ticker ORDER BY pos) AS island
  FROM numbered WHERE is_filled
),
runs AS (SELECT ticker, max(n) AS longest FROM (SELECT ticker, island, count(*) AS n FROM islands GROUP BY ALL) GROUP BY ticker)
SELECT n.ticker,
       CAST(count(*) FILTER (WHERE final_close IS NOT NULL) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE is_filled) AS BIGINT) AS filled_rows,
       CAST(coalesce(any_value(r.longest), 0) AS BIGINT) AS longest_run,
       CAST(count(*) FILTER (WHERE final_close IS NULL) AS BIGINT) AS dropped_rows
FROM numbered n LEFT JOIN runs r ON r.ticker = n.ticker GROUP BY n.ticker"""

LISTING_CURRENT_CTE = r"""
listing_current AS (
  SELECT DISTINCT listing_id, ticker, exchange, company_name, sector, currency, listed_on, delisted_on, updated_at
  FROM listings l
  WHERE updated_at = (SELECT max(updated_at) FROM listings m WHERE m.listing_id = l.listing_id)
)"""

LISTING_CURRENT = "WITH " + LISTING_CURRENT_CTE + "\nSELECT * FROM listing_current"

TICKER_REUSE = "WITH " + LISTING_CURRENT_CTE + r"""
SELECT exchange, ticker, CAST(count(DISTINCT listing_id) AS BIGINT) AS listings,
       min(listed_on) AS first_listed_on, max(listed_on) AS last_listed_on
FROM listing_current GROUP BY exchange, ticker HAVING count(DISTINCT listing_id) > 1"""

WITH_LISTING_CTE = RETURNS_CTE + "," + LISTING_CURRENT_CTE + r""",
matches AS (
  SELECT k.ticker, k.date, min(l.listing_id) AS listing_id
  FROM (SELECT DISTINCT ticker, date FROM returns) k
  JOIN listing_current l ON l.ticker = k.ticker AND l.listed_on <= k.date AND (l.delisted_on IS NULL OR k.date < l.delisted_on)
  GROUP BY k.ticker, k.date
),
with_listing AS (
  SELECT r.ticker, r.date, r.final_close, r.daily_return, r.traded_value, m.listing_id, l.exchange, l.sector
  FROM returns r LEFT JOIN matches m ON m.ticker = r.ticker AND m.date = r.date
  LEFT JOIN listing_current l ON l.listing_id = m.listing_id
)"""

PRICES_WITH_LISTING = "WITH " + WITH_LISTING_CTE + "\nSELECT * FROM with_listing"

AVERAGE_DAILY_RETURN_BY_EXCHANGE = "WITH " + WITH_LISTING_CTE + r"""
SELECT exchange, date, avg(daily_return) AS average_return, CAST(count(DISTINCT ticker) AS BIGINT) AS tickers
FROM with_listing GROUP BY exchange, date"""

AVERAGE_DAILY_RETURN_BY_SECTOR = "WITH " + WITH_LISTING_CTE + r"""
SELECT sector, date, avg(daily_return) AS average_return, CAST(count(DISTINCT ticker) AS BIGINT) AS tickers
FROM with_listing GROUP BY sector, date"""

TRADED_VALUE_BY_EXCHANGE = "WITH " + WITH_LISTING_CTE + r"""
SELECT exchange, date, sum(traded_value) AS total_traded_value, CAST(count(traded_value) AS BIGINT) AS priced_rows
FROM with_listing GROUP BY exchange, date"""

MOST_VOLATILE_BY_EXCHANGE = "WITH " + WITH_LISTING_CTE + r""",
dev AS (SELECT exchange, ticker, stddev_samp(daily_return) * sqrt(252) AS annualized_std
        FROM with_listing WHERE exchange IS NOT NULL GROUP BY exchange, ticker)
SELECT exchange, ticker, annualized_std FROM (
  SELECT *, row_number() OVER (PARTITION BY exchange ORDER BY annualized_std DESC NULLS LAST, ticker) AS rn FROM dev
) WHERE rn = 1"""

PERIOD_RETURN_30_SESSIONS = "WITH " + WITH_LISTING_CTE + r""",
sessions AS (
  SELECT exchange, cal_date, lag(cal_date, 30) OVER (PARTITION BY exchange ORDER BY cal_date) AS target
  FROM (SELECT DISTINCT exchange, cal_date FROM trading_calendar WHERE is_session)
),
ordered AS (
  SELECT ticker, date, final_close,
         row_number() OVER (PARTITION BY ticker, date ORDER BY close DESC NULLS FIRST, volume DESC NULLS LAST) AS from_end
  FROM filled
),
day_close AS (SELECT ticker, date, final_close AS day_close FROM ordered WHERE from_end = 1),
targeted AS (
  SELECT w.ticker, w.date, w.exchange, w.final_close, s.target
  FROM with_listing w ASOF LEFT JOIN sessions s ON s.exchange = w.exchange AND w.date >= s.cal_date
)
SELECT t.ticker, t.date, t.exchange, (t.final_close - d.day_close) * (100.0 / nullif(d.day_close, 0)) AS period_return
FROM targeted t ASOF LEFT JOIN day_close d ON d.ticker = t.ticker AND t.target >= d.date"""

VOLATILITY_BY_YEAR = "WITH " + RETURNS_CTE + r"""
SELECT ticker, CAST(year(date) AS INTEGER) AS year, CAST(count(daily_return) AS BIGINT) AS returns,
       stddev_samp(daily_return) AS daily_std, stddev_samp(daily_return) * sqrt(252) AS annualized_std
FROM returns GROUP BY ticker, year(date)"""

ROLLING_VOLATILITY_30_ROWS = "WITH " + ORDERED_CTE + r"""
SELECT ticker, date, CAST(count(daily_return) OVER w AS INTEGER) AS returns_in_window,
       stddev_samp(daily_return) OVER w * sqrt(252) AS rolling_std
FROM ordered WINDOW w AS (PARTITION BY ticker ORDER BY pos ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)"""

_PERIOD_CLOSES = r"""
period_rows AS (
  SELECT ticker, {period} AS period, final_close,
         row_number() OVER (PARTITION BY ticker, {period}
                            ORDER BY date DESC, close DESC NULLS FIRST, volume DESC NULLS LAST) AS from_end
  FROM filled
),
closes AS (SELECT ticker, period, final_close AS period_close FROM period_rows WHERE from_end = 1)"""

MONTHLY_RETURNS = "WITH " + RETURNS_CTE + "," + _PERIOD_CLOSES.format(period="CAST(date_trunc('month', date) AS DATE)") + r"""
SELECT ticker, period AS month, period_close AS month_close,
       (period_close - lag(period_close) OVER w) * (100.0 / nullif(lag(period_close) OVER w, 0)) AS monthly_return
FROM closes WINDOW w AS (PARTITION BY ticker ORDER BY period)"""

YEARLY_RETURNS = "WITH " + RETURNS_CTE + "," + _PERIOD_CLOSES.format(period="CAST(year(date) AS INTEGER)") + r"""
SELECT ticker, period AS year, period_close AS year_close,
       (period_close - lag(period_close) OVER w) * (100.0 / nullif(lag(period_close) OVER w, 0)) AS yearly_return
FROM closes WINDOW w AS (PARTITION BY ticker ORDER BY period)"""

MAX_DRAWDOWN = "WITH " + ORDERED_CTE + r""",
peaks AS (SELECT ticker, final_close, max(final_close) OVER (PARTITION BY ticker ORDER BY pos) AS peak FROM ordered)
SELECT ticker, max(CASE WHEN peak > 0 THEN (peak - final_close) * 100.0 / peak END) AS max_drawdown
FROM peaks GROUP BY ticker"""

TOP_DAILY_GAINERS = "WITH " + RETURNS_CTE + r"""
SELECT date, CAST(rn AS INTEGER) AS rank, ticker, daily_return FROM (
  SELECT date, ticker, daily_return,
         row_number() OVER (PARTITION BY date ORDER BY daily_return DESC, ticker) AS rn
  FROM returns WHERE daily_return IS NOT NULL
) WHERE rn <= 3"""

MOST_TRADED_BY_YEAR = "WITH " + RETURNS_CTE + r""",
means AS (SELECT CAST(year(date) AS INTEGER) AS year, ticker, avg(traded_value) AS average_traded_value
          FROM returns GROUP BY ALL)
SELECT year, ticker, average_traded_value FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY average_traded_value DESC NULLS LAST, ticker) AS rn FROM means
) WHERE rn = 1"""

MARKET_BETA = "WITH " + RETURNS_CTE + r""",
averages AS (SELECT date, avg(daily_return) AS average_return FROM returns GROUP BY date),
pairs AS (
  SELECT r.ticker,
         CASE WHEN r.daily_return IS NOT NULL AND a.average_return IS NOT NULL THEN a.average_return END AS x,
         CASE WHEN r.daily_return IS NOT NULL AND a.average_return IS NOT NULL THEN r.daily_return END AS y
  FROM returns r LEFT JOIN averages a ON a.date = r.date
)
SELECT ticker, CAST(count(x) AS BIGINT) AS pairs,
       CASE WHEN count(x) >= 30 AND var_samp(x) <> 0 THEN covar_samp(x, y) / var_samp(x) END AS beta
FROM pairs GROUP BY ticker"""

# Written as a recursion, one return at a time, rather than a closed form.
EWMA_VOLATILITY = "WITH RECURSIVE " + ORDERED_CTE + r""",
seq AS (
  SELECT ticker, date, daily_return, row_number() OVER (PARTITION BY ticker ORDER BY pos) AS k
  FROM ordered WHERE daily_return IS NOT NULL
),
state AS (
  SELECT ticker, k, daily_return * daily_return AS v FROM seq WHERE k = 1
  UNION ALL
  SELECT s.ticker, s.k, 0.94 * st.v + 0.06 * s.daily_return * s.daily_return
  FROM state st JOIN seq s ON s.ticker = st.ticker AND s.k = st.k + 1
)
SELECT s.ticker, s.date, s.daily_return, sqrt(st.v) * sqrt(252) AS ewma_vol
FROM seq s JOIN state st ON st.ticker = s.ticker AND st.k = s.k"""

CROSS_SECTIONAL_DISPERSION = "WITH " + RETURNS_CTE + r"""
SELECT date, CAST(count(daily_return) AS BIGINT) AS returns, avg(daily_return) AS average_return,
       stddev_samp(daily_return) AS dispersion
FROM returns GROUP BY date"""

MERGE_PRICE_HISTORY = "WITH " + CLEAN_CTE + r"""
SELECT ticker, date, close, volume, received_at, source_file, line_no FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY received_at DESC, source_file DESC, line_no DESC) AS rn
  FROM clean
) WHERE rn = 1"""

INCREMENTAL_PRICE_LOAD = "WITH " + DEDUP_TYPED_CTE + r"""
SELECT source_file, line_no, date, ticker, close, volume FROM dclean"""

# A stream that has processed every line ends where the batch jobs are.
STREAMING_FILL_CLOSE = FILL_CLOSE
STREAMING_AVERAGE_DAILY_RETURN = AVERAGE_DAILY_RETURN
STREAMING_REJECTED_COUNT = REJECTED_ROW_COUNT
STREAMING_MERGE_PRICES = MERGE_PRICE_HISTORY

# Written as the direct pairing of every two tickers on every common date.
RETURN_CORRELATION_PAIRS = "WITH " + WITH_LISTING_CTE + r""",
vals AS (SELECT exchange, ticker, date, avg(daily_return) AS v FROM with_listing
         WHERE exchange IS NOT NULL AND daily_return IS NOT NULL GROUP BY ALL)
SELECT a.exchange, a.ticker AS ticker_a, b.ticker AS ticker_b, CAST(count(*) AS BIGINT) AS common_dates,
       CASE WHEN var_pop(a.v) > 0 AND var_pop(b.v) > 0 THEN corr(a.v, b.v) END AS correlation
FROM vals a JOIN vals b ON a.exchange = b.exchange AND a.date = b.date AND a.ticker < b.ticker
GROUP BY ALL HAVING count(*) >= 60"""

SPLIT_CANDIDATES = "WITH " + WITH_LISTING_CTE + r""",
venues AS (SELECT DISTINCT ticker, date, exchange FROM with_listing),
moves AS (
  SELECT f.ticker, f.date, prev_date, prev_close, close, close / prev_close AS ratio
  FROM filled f LEFT JOIN venues v ON v.ticker = f.ticker AND v.date = f.date
  WHERE close > 0 AND prev_close > 0 AND prev_date < f.date AND NOT EXISTS (
    SELECT 1 FROM trading_calendar c
    WHERE c.is_session AND c.cal_date > prev_date AND c.cal_date < f.date AND (v.exchange IS NULL OR c.exchange = v.exchange)
  )
),
labelled AS (
  SELECT m.*, CASE WHEN abs(ratio * f - 1) <= 0.03 THEN 'split' ELSE 'reverse' END AS kind, CAST(f AS INTEGER) AS factor
  FROM moves m, (VALUES (2), (3), (4), (5), (10)) AS factors(f)
  WHERE abs(ratio * f - 1) <= 0.03 OR abs(ratio / f - 1) <= 0.03
)
SELECT * FROM labelled"""

PRICE_COVERAGE_BY_TICKER = "WITH " + CLEAN_CTE + r"""
SELECT ticker, CAST(count(*) AS BIGINT) AS lines, CAST(count(close) AS BIGINT) AS priced_lines,
       CAST(count(DISTINCT date) AS BIGINT) AS dates, min(date) AS first_date, max(date) AS last_date
FROM clean GROUP BY ticker"""


# Splits and listings in force; these also read corporate_actions.
ACTIONS_CTE = r"""
actions AS (
  SELECT DISTINCT a.* FROM corporate_actions a
  JOIN (SELECT action_id, max(updated_at) AS updated_at FROM corporate_actions GROUP BY action_id) USING (action_id, updated_at)
  WHERE new_shares > 0 AND old_shares > 0
),
current_listings AS (
  SELECT DISTINCT l.* FROM listings l
  JOIN (SELECT listing_id, max(updated_at) AS updated_at FROM listings GROUP BY listing_id) USING (listing_id, updated_at)
),
spelled AS (
  SELECT *, CASE WHEN regexp_full_match(t, '[0-9]{1,5}') THEN lpad(t, 6, '0') ELSE t END AS clean_ticker
  FROM (SELECT *, translate(regexp_replace(ticker, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'),
                            'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS t FROM clean)
)"""

TICKER_REPAIRS = "WITH " + CLEAN_CTE + "," + ACTIONS_CTE + r"""
SELECT s.exchange, s.ticker, count(DISTINCT (s.source_file, s.line_no)) AS lines,
       any_value((SELECT max(l.ticker) FROM current_listings l WHERE l.exchange = s.exchange AND l.ticker = s.clean_ticker)) AS repaired_ticker
FROM spelled s
WHERE NOT EXISTS (SELECT 1 FROM current_listings l WHERE l.exchange = s.exchange AND l.ticker = s.ticker)
GROUP BY s.exchange, s.ticker"""

ADJUSTED_DAILY_RETURN = "WITH " + FILLED_ALL_CTE + "," + ACTIONS_CTE + r""",
matched AS (
  SELECT f.ticker, f.date, min(l.listing_id) AS listing_id
  FROM (SELECT DISTINCT ticker, date FROM clean) f
  JOIN current_listings l ON l.ticker = f.ticker AND l.listed_on <= f.date AND (l.delisted_on IS NULL OR f.date < l.delisted_on)
  GROUP BY f.ticker, f.date
),
factors AS (
  SELECT f.ticker, f.date, f.prev_date, product(a.new_shares / a.old_shares) AS factor
  FROM (SELECT DISTINCT ticker, date, prev_date FROM filled_all) f JOIN matched m USING (ticker, date)
  JOIN actions a ON a.listing_id = m.listing_id AND f.prev_date < a.effective_on AND a.effective_on <= f.date
  GROUP BY f.ticker, f.date, f.prev_date
),
restated AS (
  SELECT f.*, CASE WHEN f.close IS NULL THEN 1.0::DOUBLE ELSE coalesce(x.factor, 1.0) END AS split_factor
  FROM filled_all f LEFT JOIN factors x USING (ticker, date, prev_date) WHERE f.final_close IS NOT NULL
)
SELECT ticker, date, final_close, prev_close, split_factor,
       (final_close - prev_close / split_factor) * (100 / nullif(prev_close / split_factor, 0)) AS adjusted_return
FROM restated"""

HISTORY_CTE = CLEAN_CTE + "," + ACTIONS_CTE + r""",
owned AS (
  SELECT s.source_file, s.line_no, s.received_at, s.date, s.exchange, s.close, s.volume, min(l.listing_id) AS listing_id
  FROM (SELECT DISTINCT * FROM spelled) s
  JOIN current_listings l ON l.exchange = s.exchange AND l.ticker = s.clean_ticker
   AND l.listed_on <= s.date AND (l.delisted_on IS NULL OR s.date < l.delisted_on)
  WHERE s.close > 0 GROUP BY ALL
),
best AS (
  SELECT * FROM owned
  QUALIFY row_number() OVER (PARTITION BY listing_id, date ORDER BY received_at DESC, source_file DESC, line_no DESC) = 1
),
adjusted AS (
  SELECT b.*, coalesce((SELECT product(a.new_shares / a.old_shares) FROM actions a
                        WHERE a.listing_id = b.listing_id AND a.effective_on > b.date), 1.0) AS split_factor
  FROM best b
),
history AS (
  SELECT listing_id, exchange, date, close, volume, split_factor,
         close / split_factor AS adjusted_close, volume * split_factor AS adjusted_volume
  FROM adjusted
)"""

ADJUSTED_PRICE_HISTORY = "WITH " + HISTORY_CTE + " SELECT * FROM history"

EXCHANGE_INDEX = "WITH " + HISTORY_CTE + r""",
grown AS (
  SELECT exchange, date, adjusted_close / lag(adjusted_close) OVER (PARTITION BY listing_id ORDER BY date) AS growth FROM history
),
days AS (SELECT exchange, date, count(growth) AS members, coalesce(avg(growth), 1) AS mean FROM grown GROUP BY exchange, date)
SELECT exchange, date, members, 100 * exp(sum(ln(mean)) OVER (PARTITION BY exchange ORDER BY date)) AS index_level FROM days"""

SPLIT_RECONCILIATION = "WITH " + HISTORY_CTE + r""",
pairs AS (
  SELECT listing_id, exchange, date, lag(date) OVER w AS previous_date, lag(close) OVER w / close AS observed_factor
  FROM history WINDOW w AS (PARTITION BY listing_id ORDER BY date)
),
declared AS (
  SELECT p.*, (SELECT product(a.new_shares / a.old_shares) FROM actions a WHERE a.listing_id = p.listing_id
               AND p.previous_date < a.effective_on AND a.effective_on <= p.date) AS declared_factor
  FROM pairs p WHERE previous_date IS NOT NULL
),
judged AS (
  SELECT *, CASE
    WHEN declared_factor IS NOT NULL AND abs(ln(observed_factor) - ln(declared_factor)) < abs(ln(observed_factor)) THEN 'confirmed'
    WHEN declared_factor IS NOT NULL THEN 'not_seen'
    WHEN list_min([abs(abs(ln(observed_factor)) - ln(f)) FOR f IN [2, 3, 4, 5, 10]]) < 0.1
     AND NOT EXISTS (SELECT 1 FROM trading_calendar c WHERE c.exchange = d.exchange AND c.is_session
                     AND c.cal_date > d.previous_date AND c.cal_date < d.date) THEN 'undeclared' END AS status
  FROM declared d
)
SELECT listing_id, date, previous_date, declared_factor, observed_factor, status FROM judged WHERE status IS NOT NULL"""

MOMENTUM_BACKTEST = "WITH " + HISTORY_CTE + r""",
months AS (
  SELECT listing_id, CAST(date_trunc('month', date) AS DATE) AS month, arg_max(adjusted_close, date) AS close FROM history GROUP BY ALL
),
ranked AS (
  SELECT m.month, a.close AS last, n.close AS now,
         row_number() OVER (PARTITION BY m.month ORDER BY a.close / b.close DESC, a.listing_id) AS place,
         count(*) OVER (PARTITION BY m.month) AS listings
  FROM (SELECT DISTINCT month FROM months) m
  JOIN months a ON a.month = m.month - INTERVAL 1 MONTH
  JOIN months b ON b.month = m.month - INTERVAL 12 MONTH AND b.listing_id = a.listing_id
  LEFT JOIN months n ON n.month = m.month AND n.listing_id = a.listing_id
),
gains AS (SELECT month, place <= ceil(listings / 10) AS held, coalesce((now / last - 1) * 100, 0) AS gain FROM ranked),
results AS (
  SELECT month, count(*) AS eligible, count(*) FILTER (held) AS held,
         avg(gain) FILTER (held) AS portfolio_return, avg(gain) AS market_return
  FROM gains GROUP BY month
)
SELECT *, 100 * product(1 + portfolio_return / 100) OVER (ORDER BY month) AS portfolio_value FROM results"""

# Each delivery time of a key is asked for its winner among everything received so far.
PRICE_HISTORY_AS_KNOWN = "WITH " + CLEAN_CTE + r""",
moments AS (SELECT DISTINCT ticker, date, received_at AS known_from FROM clean),
known AS (
  SELECT m.*, c.close, c.volume FROM moments m JOIN clean c ON c.ticker = m.ticker AND c.date = m.date AND c.received_at <= m.known_from
  QUALIFY row_number() OVER (PARTITION BY m.ticker, m.date, m.known_from
                             ORDER BY c.received_at DESC, c.source_file DESC, c.line_no DESC) = 1
),
changes AS (
  SELECT * FROM known WINDOW w AS (PARTITION BY ticker, date ORDER BY known_from)
  QUALIFY row_number() OVER w = 1 OR close IS DISTINCT FROM lag(close) OVER w OR volume IS DISTINCT FROM lag(volume) OVER w
)
SELECT ticker, date, close, volume, known_from, lead(known_from) OVER (PARTITION BY ticker, date ORDER BY known_from) AS known_until
FROM changes"""

SUSPECT_CLOSES = "WITH " + HISTORY_CTE + r""",
placed AS (SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY date) AS n FROM history),
levels AS (
  SELECT a.listing_id, a.n, a.date, a.adjusted_close, median(b.adjusted_close) AS median_close
  FROM placed a JOIN placed b ON b.listing_id = a.listing_id AND b.n BETWEEN a.n - 10 AND a.n + 10 GROUP BY ALL
),
spreads AS (
  SELECT a.listing_id, a.date, a.adjusted_close, a.median_close, 1.4826 * median(abs(b.adjusted_close - a.median_close)) AS spread
  FROM levels a JOIN placed b ON b.listing_id = a.listing_id AND b.n BETWEEN a.n - 10 AND a.n + 10 GROUP BY ALL
)
SELECT * FROM spreads WHERE abs(adjusted_close - median_close) > greatest(5 * spread, 1e-9 * median_close)"""

VALUE_AT_RISK_BACKTEST = "WITH " + HISTORY_CTE + r""",
grown AS (
  SELECT exchange, date, adjusted_close / lag(adjusted_close) OVER (PARTITION BY listing_id ORDER BY date) AS growth FROM history
),
market AS (
  SELECT exchange, date, (avg(growth) - 1) * 100 AS market_return, row_number() OVER (PARTITION BY exchange ORDER BY date) AS n
  FROM grown WHERE growth IS NOT NULL GROUP BY exchange, date
),
limits AS (
  SELECT a.exchange, a.date, a.n, a.market_return, -list_sort(list(b.market_return))[3] AS value_at_risk
  FROM market a JOIN market b ON b.exchange = a.exchange AND b.n BETWEEN a.n - 250 AND a.n - 1 WHERE a.n > 250 GROUP BY ALL
),
judged AS (SELECT *, market_return < -value_at_risk - 1e-9 AS breach FROM limits)
SELECT exchange, date, market_return, value_at_risk, breach,
       CAST(count(*) FILTER (breach) OVER (PARTITION BY exchange ORDER BY n ROWS BETWEEN 249 PRECEDING AND CURRENT ROW) AS BIGINT) AS breaches
FROM judged"""

PEAK_SUSPENSIONS = "WITH " + HISTORY_CTE + r""",
gaps AS (
  SELECT listing_id, exchange, date AS next_date, lag(date) OVER (PARTITION BY listing_id ORDER BY date) AS last_date FROM history
),
suspended AS (
  SELECT g.exchange, g.listing_id, c.cal_date FROM gaps g
  JOIN (SELECT DISTINCT exchange, cal_date FROM trading_calendar WHERE is_session) c
    ON c.exchange = g.exchange AND c.cal_date > g.last_date AND c.cal_date < g.next_date
  QUALIFY count(*) OVER (PARTITION BY g.listing_id, g.next_date) >= 5
),
days AS (SELECT exchange, cal_date, count(*) AS n FROM suspended GROUP BY ALL),
peaks AS (SELECT exchange, max(n) AS n FROM days GROUP BY exchange)
SELECT exchange, n AS most_suspended, min(cal_date) AS first_session, count(*) AS sessions FROM days JOIN peaks USING (exchange, n) GROUP BY ALL"""
