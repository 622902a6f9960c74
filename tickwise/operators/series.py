"""Per-ticker time-series scans that stay parallel when one ticker is huge.

A series is all rows of one ticker in *series order*: date, then close
ascending with NULL last, then volume ascending with NULL first.  Rows equal
in all three are interchangeable.

A plain ``Window.partitionBy('ticker')`` would put a whole ticker in one
task.  Instead every scan here runs in two levels:

1. rows are hash-partitioned by (ticker, month) and scanned locally with a
   window inside each month;
2. a small summary per (ticker, month) -- one row per month, bounded by the
   calendar rather than by the number of delivered lines -- is scanned per
   ticker to give each month its carry-in from earlier months;
3. the carry-in is joined back on (ticker, month).  The summary side is
   small, so adaptive execution broadcasts it when it fits and shuffles it
   otherwise; the big side keeps its partitioning.

The result is exact and needs one shuffle of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SERIES_KEY = "ticker"
BUCKET = "series_bucket"
POSITION = "series_pos"

FILL_COLUMNS = ("ticker", "date", "close", "volume", "prev_date", "prev_close", "final_close")


def series_order() -> list[Column]:
    """The order of rows inside a ticker's series."""
    return [F.col("date").asc(), F.col("close").asc_nulls_last(), F.col("volume").asc_nulls_first()]


def filled_order(columns: list[str]) -> list[Column]:
    """Series order, with ties of filled rows broken the way the fill saw them.

    Two identical priced lines take different previous closes (the second
    one's is the first one's close), so after a fill they are ordered by
    prev_date and prev_close as well; rows still equal then are equal in
    every derived value.
    """
    order = series_order()
    if "prev_date" in columns and "prev_close" in columns:
        order += [F.col("prev_date").asc_nulls_first(), F.col("prev_close").asc_nulls_first()]
    return order


def bucket_of(date_col: str | Column = "date") -> Column:
    """The month a row belongs to: the unit of parallelism of series scans."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.trunc(c, "month")


def with_bucket(df: DataFrame, key: str = SERIES_KEY) -> DataFrame:
    """Add the month bucket and hash-partition rows by (key, bucket)."""
    if BUCKET not in df.columns:
        df = df.withColumn(BUCKET, bucket_of("date"))
    return df.repartition(key, BUCKET)


def local_window(key: str = SERIES_KEY, order: list[Column] | None = None) -> Window:
    return Window.partitionBy(key, BUCKET).orderBy(*(order or series_order()))


def _earlier_buckets(key: str = SERIES_KEY) -> Window:
    return Window.partitionBy(key).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)


def last_row_key(value: Column) -> Column:
    """A struct whose maximum over rows is the last row in series order.

    Its ``value`` field carries ``value`` of that row.
    """
    return F.struct(
        F.col("date").alias("k_date"),
        F.col("close").isNull().alias("k_close_missing"),
        F.col("close").alias("k_close"),
        F.col("volume").isNotNull().alias("k_volume_present"),
        F.col("volume").alias("k_volume"),
        value.alias("value"),
    )


def fill_close(
    clean: DataFrame, leading: str = "drop", key: str = SERIES_KEY, previous_row_close: bool = False
) -> DataFrame:
    """Carry each ticker's last known close forward over gaps of any length.

    Adds prev_date and prev_close, the date and close of the nearest earlier
    row in series order that has a close (a same-date row counts), and
    final_close = close when present, else prev_close.  No row is added,
    multiplied or reordered out of existence, and no missing date is
    invented.

    ``leading='drop'`` removes rows that still have no final_close (before a
    ticker's first close, or tickers never priced); ``leading='keep'`` keeps
    them with NULLs.  The result keeps the ``series_bucket`` column and is
    partitioned by (ticker, series_bucket) for the scans that follow.

    ``previous_row_close=True`` also adds prev_row_close, the raw close of
    the previous row in series order (NULL when that row has none, and for
    a series' first row), computed in the same window and month summary as
    the fill instead of a second pass over all rows.  Dropped leading rows
    have no close, so the previous kept row and the previous raw row give
    the same value.
    """
    if leading not in ("drop", "keep"):
        raise ValueError("leading must be 'drop' or 'keep'")
    # Exact copies (same ticker, date, close and volume) collapse into one row
    # with a count before anything moves: the partial aggregate runs map-side,
    # so a line delivered many times is never shuffled, sorted or windowed as
    # many rows.  The fill runs over distinct rows; copies are expanded after.
    distinct = clean.groupBy(key, "date", "close", "volume").agg(F.count(F.lit(1)).alias("_copies"))
    base = with_bucket(distinct, key)
    # volume rides along in the struct to keep series order for the maximum;
    # the copy count never decides it (distinct rows differ before it) but
    # makes both branches read the same columns, so they share one shuffle
    priced = F.when(
        F.col("close").isNotNull(),
        F.struct(
            F.col("date").alias("date"),
            F.col("close").alias("close"),
            F.col("volume").alias("volume"),
            F.col("_copies").alias("copies"),
        ),
    )
    window = local_window(key)
    before = window.rowsBetween(Window.unboundedPreceding, -1)
    rows = base.withColumn("_prev", F.last(priced, ignorenulls=True).over(before))
    # Latest priced (date, close, volume) of each month: the maximum of the
    # struct is the last priced row in series order.
    summaries = [F.max(priced).alias("_last")]
    carries = [F.max("_last").over(_earlier_buckets(key)).alias("_carry")]
    if previous_row_close:
        # the lagged struct is NULL only for a month's first row, which takes
        # the last row of the month before
        rows = rows.withColumn("_lag_row", F.lag(F.struct(F.col("close").alias("close"))).over(window))
        summaries.append(F.max(last_row_key(F.col("close"))).alias("_row_last"))
        carries.append(
            F.lag("_row_last").over(Window.partitionBy(key).orderBy(BUCKET)).getField("value").alias("_row_carry")
        )
    month_last = base.groupBy(key, BUCKET).agg(*summaries)
    carry = month_last.select(key, BUCKET, *carries)
    copies = expand_copies(rows.join(carry, [key, BUCKET], "left"))
    # The first copy of a row sees the rows before it; a later copy of a
    # priced row sees the copy just before it, that is the row itself.
    first = F.col("_first_copy")
    own = F.when(F.col("close").isNotNull(), priced)
    prev = F.when(first | F.col("close").isNull(), F.coalesce(F.col("_prev"), F.col("_carry"))).otherwise(own)
    extra = []
    if previous_row_close:
        earlier = F.when(F.col("_lag_row").isNull(), F.col("_row_carry")).otherwise(F.col("_lag_row").getField("close"))
        extra.append(F.when(first, earlier).otherwise(F.col("close")).alias("prev_row_close"))
    filled = copies.select(
        key,
        "date",
        "close",
        "volume",
        prev.getField("date").alias("prev_date"),
        prev.getField("close").alias("prev_close"),
        F.coalesce(F.col("close"), prev.getField("close")).alias("final_close"),
        *extra,
        BUCKET,
    )
    if leading == "drop":
        filled = filled.where(F.col("final_close").isNotNull())
    return filled


COPY_CHUNK = 1 << 16


def expand_copies(df: DataFrame, count: str = "_copies") -> DataFrame:
    """One row per copy of each row of ``df`` (``count`` copies), flagging the first as ``_first_copy``.

    Copies are generated in chunks of at most ``COPY_CHUNK``, so no array
    grows with the number of copies; generation streams and keeps the
    input's partitioning.
    """
    chunked = df.withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col(count) - 1) / COPY_CHUNK))))
    in_chunk = F.least(F.lit(COPY_CHUNK).cast("long"), F.col(count) - F.col("_chunk") * COPY_CHUNK)
    expanded = chunked.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), in_chunk)))
    return expanded.withColumn("_first_copy", (F.col("_chunk") == 0) & (F.col("_copy") == 1)).drop("_chunk", "_copy")


def with_previous_row(df: DataFrame, value: Column, name: str, key: str = SERIES_KEY) -> DataFrame:
    """Add ``name``: ``value`` of the previous row of the same series, NULL for the first.

    Within a month the previous row comes from a window; the first row of a
    month takes the last row of the latest earlier month that has rows.
    """
    if BUCKET not in df.columns:
        df = with_bucket(df, key)
    w = local_window(key)
    rows = df.withColumn("_lag", F.lag(value).over(w)).withColumn("_first", F.row_number().over(w) == 1)
    month_last = df.groupBy(key, BUCKET).agg(F.max(last_row_key(value)).alias("_last"))
    prev_month = month_last.select(
        key, BUCKET, F.lag("_last").over(Window.partitionBy(key).orderBy(BUCKET)).getField("value").alias("_carry")
    )
    out = rows.join(prev_month, [key, BUCKET], "left")
    out = out.withColumn(name, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_lag")))
    return out.drop("_lag", "_first", "_carry")


def with_series_position(df: DataFrame, key: str = SERIES_KEY) -> DataFrame:
    """Add ``series_pos``, the 1-based position of each row in its series.

    Interchangeable rows may swap positions, which changes no derived value.
    """
    if BUCKET not in df.columns:
        df = with_bucket(df, key)
    counts = df.groupBy(key, BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        key, BUCKET, F.coalesce(F.sum("_n").over(_earlier_buckets(key)), F.lit(0)).alias("_offset")
    )
    rows = df.withColumn("_rn", F.row_number().over(local_window(key, filled_order(df.columns))))
    out = rows.join(offsets, [key, BUCKET], "left")
    return out.withColumn(POSITION, F.col("_offset") + F.col("_rn")).drop("_offset", "_rn")


def with_lagged_value(df: DataFrame, value: str, periods: int, name: str, key: str = SERIES_KEY) -> DataFrame:
    """Add ``name``: ``value`` of the row ``periods`` rows earlier in the series.

    Rows are numbered across months and matched by an equi-join on
    (ticker, position), which spreads even the largest ticker evenly.
    """
    if periods < 1:
        raise ValueError("periods must be at least 1")
    positioned = with_series_position(df, key)
    shifted = positioned.select(
        key, (F.col(POSITION) + F.lit(periods)).alias(POSITION), F.col(value).alias(name)
    )
    return positioned.join(shifted, [key, POSITION], "left").drop(POSITION)


def asof_lookup(
    probes: DataFrame,
    facts: DataFrame,
    on: str,
    value: str,
    key: str = SERIES_KEY,
    probe_on: str | None = None,
) -> DataFrame:
    """Backward as-of match of probes against facts of the same key.

    ``facts`` holds at most one row per (key, on).  Each probe row gets
    ``asof_on`` and ``asof_value``: ``on`` and ``value`` of the fact with the
    greatest ``on`` not after the probe's ``probe_on`` (default ``on``);
    NULL when there is none.  Facts and probes are scanned together per
    (key, month) with a carry-in from earlier months, so no range join and
    no per-key task is needed.
    """
    probe_on = probe_on or on
    probe_cols = [c for c in probes.columns if c != key]
    facts_u = facts.select(
        key,
        F.col(on).alias("_on"),
        F.lit(0).alias("_kind"),
        F.struct(F.col(on).alias("on"), F.col(value).alias("value")).alias("_fact"),
    )
    probes_u = probes.select(
        key,
        F.col(probe_on).alias("_on"),
        F.lit(1).alias("_kind"),
        F.struct(*[F.col(c) for c in probe_cols]).alias("_probe"),
    )
    both = facts_u.unionByName(probes_u, allowMissingColumns=True).withColumn(BUCKET, bucket_of("_on")).repartition(key, BUCKET)
    upto = Window.partitionBy(key, BUCKET).orderBy("_on", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    scanned = both.withColumn("_local", F.last("_fact", ignorenulls=True).over(upto))
    month_last = both.groupBy(key, BUCKET).agg(F.max("_fact").alias("_last"))
    carry = month_last.select(key, BUCKET, F.max("_last").over(_earlier_buckets(key)).alias("_carry"))
    matched = (
        scanned.where(F.col("_kind") == 1)
        .join(carry, [key, BUCKET], "left")
        .withColumn("_m", F.coalesce("_local", "_carry"))
    )
    return matched.select(
        key,
        *[F.col("_probe").getField(c).alias(c) for c in probe_cols],
        F.col("_m").getField("on").alias("asof_on"),
        F.col("_m").getField("value").alias("asof_value"),
    )


CHUNK_ROWS = 4096


def with_trailing_rows(df: DataFrame, rows: int, aggregates: dict[str, Column], key: str = SERIES_KEY) -> DataFrame:
    """Add window aggregates over each row and the ``rows - 1`` rows before it.

    The series is numbered and cut into chunks of ``CHUNK_ROWS`` positions, or
    of ``rows`` if that is more; each chunk also receives the last ``rows - 1``
    rows of the chunk before it as read-only context.  A row-framed window
    inside each chunk then sees exactly the rows it would see over the whole
    series, and a ticker of any length is spread over many tasks.
    ``aggregates`` maps new column names to window aggregate expressions
    (``F.stddev_samp('x')``, ...).
    """
    if rows < 1:
        raise ValueError("rows must be at least 1")
    size = max(CHUNK_ROWS, rows)
    chunk, offset = F.floor((F.col(POSITION) - 1) / size), (F.col(POSITION) - 1) % size
    chunks = F.when(offset > size - rows, F.array(chunk, chunk + 1)).otherwise(F.array(chunk))
    both = with_series_position(df, key).withColumn("_chunk", F.explode(chunks))
    w = Window.partitionBy(key, "_chunk").orderBy(POSITION).rowsBetween(-(rows - 1), 0)
    out = both.withColumns({name: agg.over(w) for name, agg in aggregates.items()})
    return out.where(F.col("_chunk") == chunk).drop("_chunk")
