"""Daily price series: typing, cleaning, indexing, splitting and scaling.

A price series is identified by ``series_id`` (the ticker).  Raw rows keep
``source_file``, ``line_no`` and ``loaded_at`` so that ties on the same day
order the same way everywhere: ``(date, loaded_at, source_file, line_no)``.

Nothing here sends a whole series to one task.  The dense index is built
from per-month counts and offsets, per-series statistics are grouped
aggregations joined back, and trailing windows run over chunks of
consecutive rows with the look-back copied across chunk edges (see
``tradewind.operators.chunks``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewind.functions.parsing import cast_close, is_number, parse_date
from tradewind.operators.chunks import (
    backfill_across_chunks, chunk_window, dense_index, own_rows, with_halo,
)

# Chronological order of the rows of one series; the last three fields break
# ties between restated or repeated lines of the same day.
ROW_ORDER = ["date", "loaded_at", "source_file", "line_no"]

# Chronological split: the first 70% of a series trains, the next 15%
# validates, the rest tests.
TRAIN_SHARE = 0.7
VALIDATION_SHARE = 0.15

SPLITS = ("train", "validation", "test")


def series_window(*keys: str) -> Window:
    keys = keys or ("series_id",)
    return Window.partitionBy(*keys).orderBy(*ROW_ORDER)


def project_prices(raw: DataFrame) -> DataFrame:
    """Type the ticker, date and close of raw daily rows; junk becomes null.

    Keeps ``source_file``, ``line_no`` and ``loaded_at``, which order ties.
    """
    return raw.select(
        F.col("ticker").alias("series_id"),
        parse_date("date").alias("date"),
        cast_close("close").alias("close"),
        "source_file", "line_no", "loaded_at")


def is_clean(projected: DataFrame | None = None) -> Column:
    """Predicate of a usable daily close: ticker, date and a non-NaN close."""
    return F.col("series_id").isNotNull() & F.col("date").isNotNull() & is_number("close")


def clean_daily_bars(projected: DataFrame) -> DataFrame:
    """Keep rows with a ticker, a date and a close that is neither null nor NaN.

    Repeated lines and restatements all stay; nothing is deduplicated.
    """
    return projected.where(is_clean()).select(
        "series_id", "date", "close", "source_file", "line_no", "loaded_at")


def clean_bars_from_raw(raw: DataFrame) -> DataFrame:
    return clean_daily_bars(project_prices(raw))


def quarantine_bad_price_rows(raw: DataFrame) -> DataFrame:
    """Raw rows that fail validation, with the first reason each one failed.

    Reasons, in order: ``missing_ticker``, ``bad_date``, ``bad_close``.
    """
    date = parse_date("date")
    close = cast_close("close")
    reason = (F.when(F.col("ticker").isNull(), F.lit("missing_ticker"))
              .when(date.isNull(), F.lit("bad_date"))
              .when(~is_number(close), F.lit("bad_close")))
    return (raw.select("source_file", "line_no", "ticker", "date", "close", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def month_bucket() -> Column:
    """Coarse chunk key that follows the row order: the month of the date."""
    return F.trunc("date", "month")


def row_index(clean: DataFrame) -> DataFrame:
    """Dense 0-based chronological ``idx`` per series that ignores calendar gaps."""
    return dense_index(clean, ["series_id"], ROW_ORDER, month_bucket())


def series_stats(clean: DataFrame) -> DataFrame:
    """Row count, min and max close per series (one grouped aggregation)."""
    return clean.groupBy("series_id").agg(F.count(F.lit(1)).alias("_n"), F.min("close").alias("lo"),
                                          F.max("close").alias("hi"))


def chronological_sort(clean: DataFrame) -> DataFrame:
    """One global order by series, then date and tie fields, with a 0-based ``pos``.

    The global ``orderBy`` is a range-partitioned sort; positions then come
    from per-partition counts and a running offset, so no task ever sees more
    than its own range of rows.
    """
    order = ["series_id"] + ROW_ORDER
    sorted_df = clean.orderBy(*order)
    return _global_positions(sorted_df, order)


def _global_positions(sorted_df: DataFrame, order: list[str]) -> DataFrame:
    """Attach a 0-based global position to rows sorted across partitions.

    The sorted rows are checkpointed first, so the pass that counts rows per
    partition and the pass that numbers them see exactly the same partitions.
    Inside a partition the position comes from ``monotonically_increasing_id``
    (partition index in the upper bits, row number in the lower 33 bits), so
    no further shuffle is needed; the per-partition offsets are a table with
    one row per partition.
    """
    fixed = sorted_df.checkpoint(eager=True)
    part = F.spark_partition_id().cast("long")
    numbered = (fixed.withColumn("_part", part)
                .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_part"), 33)))
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a tiny table whose size is the partition count.
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(running), F.lit(0)))
    joined = numbered.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
    return joined.select((F.col("_offset") + F.col("_local")).cast("long").alias("pos"),
                         *[c for c in sorted_df.columns])


def split_bounds(n: Column, train: float = TRAIN_SHARE, val: float = VALIDATION_SHARE):
    """Train and validation sizes ``floor(n*train)``, ``floor(n*val)`` in doubles."""
    a = F.floor(n.cast("double") * F.lit(train)).cast("long")
    b = F.floor(n.cast("double") * F.lit(val)).cast("long")
    return a, b


def split_sizes(clean: DataFrame, train: float = TRAIN_SHARE, val: float = VALIDATION_SHARE) -> DataFrame:
    """Rows per series and the sizes of its train, validation and test splits."""
    counted = clean.groupBy("series_id").agg(F.count(F.lit(1)).alias("n"))
    a, b = split_bounds(F.col("n"), train, val)
    return counted.select("series_id", "n", a.alias("train_size"), b.alias("val_size"),
                          (F.col("n") - a - b).alias("test_size"))


def split_label(idx: Column, n: Column, train: float = TRAIN_SHARE, val: float = VALIDATION_SHARE) -> Column:
    a, b = split_bounds(n, train, val)
    return (F.when(idx < a, F.lit("train"))
            .when(idx < a + b, F.lit("validation"))
            .otherwise(F.lit("test")))


def chronological_split(clean: DataFrame, train: float = TRAIN_SHARE,
                        val: float = VALIDATION_SHARE) -> DataFrame:
    """Label each row train / validation / test by its chronological position."""
    indexed = dense_index(clean, ["series_id"], ROW_ORDER, month_bucket(), count_as="_n")
    return indexed.withColumn("split", split_label(F.col("idx"), F.col("_n"), train, val)).drop("_n")


def minmax_fit(clean: DataFrame) -> DataFrame:
    """Per-series scaler: smallest and largest close, and the row count."""
    return clean.groupBy("series_id").agg(
        F.min("close").alias("lo"), F.max("close").alias("hi"), F.count(F.lit(1)).alias("n"))


def minmax_fit_train(prepared: DataFrame) -> DataFrame:
    """Per-series scaler fitted on train rows only (no look-ahead into later splits)."""
    return (prepared.where(F.col("split") == "train").groupBy("series_id")
            .agg(F.min("close").alias("lo"), F.max("close").alias("hi"),
                 F.count(F.lit(1)).alias("n_train")))


def scale_value(x: Column, lo: Column, hi: Column) -> Column:
    """``(x - lo) / (hi - lo)``; 0.5 for a constant series, never dividing by zero."""
    return F.when(hi == lo, F.lit(0.5)).otherwise((x - lo) / (hi - lo))


def unscale_value(s: Column, lo: Column, hi: Column) -> Column:
    """Inverse of ``scale_value``: ``s * (hi - lo) + lo`` (``lo`` for a constant series)."""
    return F.when(hi == lo, lo).otherwise(s * (hi - lo) + lo)


def minmax_transform(indexed: DataFrame, scaler: DataFrame, value: str = "close",
                     out: str = "scaled") -> DataFrame:
    """Scale ``value`` per series into [0, 1] with the series' fitted scaler.

    The scaler has one row per series; the join is on ``series_id``.  Values
    are not clipped.
    """
    s = scaler.select("series_id", F.col("lo").alias("_lo"), F.col("hi").alias("_hi"))
    return (indexed.join(s, "series_id", "inner")
            .withColumn(out, scale_value(F.col(value), F.col("_lo"), F.col("_hi")))
            .drop("_lo", "_hi"))


def minmax_inverse(scaled: DataFrame, scaler: DataFrame, cols=("scaled",), suffix: str | None = None) -> DataFrame:
    """Map scaled columns back to prices with the series scaler.

    Each column in ``cols`` is replaced (or written to ``<col><suffix>``).
    """
    s = scaler.select("series_id", F.col("lo").alias("_lo"), F.col("hi").alias("_hi"))
    out = scaled.join(s, "series_id", "inner")
    for c in cols:
        out = out.withColumn(c + (suffix or ""), unscale_value(F.col(c), F.col("_lo"), F.col("_hi")))
    return out.drop("_lo", "_hi")


def prepare_price_splits(clean: DataFrame, train: float = TRAIN_SHARE,
                         val: float = VALIDATION_SHARE) -> DataFrame:
    """Clean rows with ``idx``, ``split`` and the min-max ``scaled`` close.

    The index, the row count and the scaler's min and max all come from one
    ``dense_index`` pass: rows are shuffled once by (series, month), and the
    per-series totals are rolled up from the small per-month table.  ``lo``
    and ``hi`` are kept for the scaler table.
    """
    staged = dense_index(clean.select("series_id", "date", "close", "loaded_at", "source_file", "line_no"),
                         ["series_id"], ROW_ORDER, month_bucket(), count_as="_n", min_max="close")
    return staged.select(
        "series_id", "date", "idx",
        split_label(F.col("idx"), F.col("_n"), train, val).alias("split"),
        "close",
        scale_value(F.col("close"), F.col("lo"), F.col("hi")).alias("scaled"),
        "lo", "hi")


def scaler_of(prepared: DataFrame) -> DataFrame:
    """The per-series scaler carried by prepared rows."""
    return prepared.groupBy("series_id").agg(F.first("lo").alias("lo"), F.first("hi").alias("hi"))


def rolling_mean(df: DataFrame, value: str = "close", size: int = 5, out: str | None = None,
                 keys=("series_id",), order: str = "idx") -> DataFrame:
    """Trailing mean of the last ``size`` rows, null until the frame is full.

    Runs per chunk of consecutive rows with the previous ``size - 1`` rows
    copied in, so a long series is spread over many tasks.
    """
    out = out or f"mean{size}"
    frame = chunk_window(list(keys), order).rowsBetween(1 - size, 0)
    full = (F.count(F.lit(1)).over(frame) == size) & (F.count(F.col(value)).over(frame) == size)
    staged = with_halo(df, size - 1, order)
    return own_rows(staged.withColumn(out, F.when(full, F.avg(value).over(frame))))


def backfill(df: DataFrame, value: str, out: str | None = None, keys=("series_id",),
             order: str = "idx") -> DataFrame:
    """Fill null or NaN values with the nearest later value of the series.

    Within a chunk this is a running ``last(ignorenulls)`` over a descending
    frame (linear; an ``unboundedFollowing`` frame would be quadratic); across
    chunks the first usable value of the next non-empty chunk is carried back.
    """
    out = out or f"{value}_filled"
    usable = F.when(is_number(value), F.col(value))
    return backfill_across_chunks(df, usable, out, list(keys), order)


def smoothed(df: DataFrame, value: str = "close", size: int = 5, keys=("series_id",),
             order: str = "idx") -> DataFrame:
    """Trailing mean, with the first rows filled by the first full mean."""
    mean_col = f"mean{size}"
    with_mean = rolling_mean(df, value, size, mean_col, keys, order)
    return backfill(with_mean, mean_col, "smoothed", keys, order)
