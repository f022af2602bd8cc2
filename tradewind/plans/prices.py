"""Jobs over the historic daily-bar files: typing, cleaning, splitting, scaling.

Each job takes ``(spark, root)``, where ``root`` is the folder holding the
raw tables, and returns a DataFrame.  The ``*_SQL`` constants state the same
result in plain SQL over the raw tables (DuckDB dialect); the test suite runs
both and compares them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.functions.parsing import cast_close, is_finite, parse_date
from tradewind.operators import forecasts as fc_ops
from tradewind.operators import latest as latest_ops
from tradewind.operators import prices as ops
from tradewind.operators import windows as win_ops
from tradewind.session import scratch_path
from tradewind.sources import datasets
from tradewind.sources.tables import read_table


def market_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "market_csv")


def clean_bars(spark: SparkSession, root: str) -> DataFrame:
    return ops.clean_bars_from_raw(market_rows(spark, root))


def merged_bars(spark: SparkSession, root: str) -> DataFrame:
    return latest_ops.merged_bars(clean_bars(spark, root))


def prepared_rows(spark: SparkSession, root: str) -> DataFrame:
    return ops.prepare_price_splits(clean_bars(spark, root))


# --- typing and cleaning ---------------------------------------------------

_TRIMMED_CLOSE = r"regexp_replace(close, '^\s+|\s+$', '', 'g')"

PARSED_DATE_SQL = r"""case when regexp_full_match(date, '\d{4}-\d{2}-\d{2}')
                      then try_strptime(date, '%Y-%m-%d')::date end"""

PARSED_CLOSE_SQL = rf"""case when {_TRIMMED_CLOSE} = 'NaN' then 'NaN'::double
                       when regexp_full_match({_TRIMMED_CLOSE}, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
                       then try_cast({_TRIMMED_CLOSE} as double) end"""

PROJECTED_PRICES_SQL = f"""
select ticker as series_id, {PARSED_DATE_SQL} as date, {PARSED_CLOSE_SQL} as close,
       source_file, line_no, loaded_at
from market_csv"""

CLEAN_BARS_SQL = f"""
select series_id, date, close, source_file, line_no, loaded_at
from ({PROJECTED_PRICES_SQL}) p
where series_id is not null and date is not null and close is not null and not isnan(close)"""

MERGED_BARS_SQL = f"""
select series_id, date, close, source_file, line_no, loaded_at
from ({CLEAN_BARS_SQL}) c
qualify row_number() over (partition by series_id, date
                           order by loaded_at desc, source_file desc, line_no desc) = 1"""

INDEXED_BARS_SQL = f"""
select *, row_number() over (partition by series_id
                             order by date, loaded_at, source_file, line_no) - 1 as idx
from ({CLEAN_BARS_SQL}) c"""

PREPARED_ROWS_SQL = f"""
select series_id, date, idx,
       case when idx < floor(n * 0.7::double) then 'train'
            when idx < floor(n * 0.7::double) + floor(n * 0.15::double) then 'validation'
            else 'test' end as split,
       close,
       case when hi = lo then 0.5 else (close - lo) / (hi - lo) end as scaled
from (select *, count(*) over (partition by series_id) as n,
             min(close) over (partition by series_id) as lo,
             max(close) over (partition by series_id) as hi
      from ({INDEXED_BARS_SQL}) i) s"""


def project_prices(spark: SparkSession, root: str) -> DataFrame:
    """Typed ticker, date and close of every raw row, with its tie-order fields."""
    return ops.project_prices(market_rows(spark, root))


def clean_daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows with a ticker, a real date and a usable close."""
    return clean_bars(spark, root)


QUARANTINE_SQL = f"""
select source_file, line_no, ticker, date, close,
       case when ticker is null then 'missing_ticker'
            when ({PARSED_DATE_SQL}) is null then 'bad_date'
            else 'bad_close' end as reason
from market_csv
where ticker is null or ({PARSED_DATE_SQL}) is null
   or ({PARSED_CLOSE_SQL}) is null or isnan({PARSED_CLOSE_SQL})"""


def quarantine_bad_price_rows(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Rows failing validation, with the first reason, written to their own table.

    The quarantine table is written to ``target`` (a fresh folder under the
    shared checkpoint folder by default) and returned as read back.
    """
    target = target or scratch_path(spark, "price_quarantine")
    ops.quarantine_bad_price_rows(market_rows(spark, root)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


PARSE_DATE_SQL = f"select source_file, line_no, date as date_text, {PARSED_DATE_SQL} as date from market_csv"


def parse_trade_date(spark: SparkSession, root: str) -> DataFrame:
    """Each raw date text and its strict yyyy-MM-dd parse (null when it does not match)."""
    raw = market_rows(spark, root)
    return raw.select("source_file", "line_no", F.col("date").alias("date_text"),
                      parse_date("date").alias("date"))


CAST_CLOSE_SQL = f"select source_file, line_no, close as close_text, {PARSED_CLOSE_SQL} as close from market_csv"


def cast_close_price(spark: SparkSession, root: str) -> DataFrame:
    """Each raw close text and its double value (null for junk, NaN for 'NaN')."""
    raw = market_rows(spark, root)
    return raw.select("source_file", "line_no", F.col("close").alias("close_text"),
                      cast_close("close").alias("close"))


PRICE_QUALITY_SQL = f"""
with p as (
  select source_file, line_no, ticker, {PARSED_DATE_SQL} as d, {PARSED_CLOSE_SQL} as c from market_csv),
keys as (
  select ticker, d, count(distinct source_file) as files from p
  where ticker is not null and trim(ticker) <> '' and d is not null group by ticker, d)
select p.source_file, count(*) as rows,
       count(*) filter (where p.ticker is null or trim(p.ticker) = '') as missing_ticker,
       count(*) filter (where p.d is null) as bad_date,
       count(*) filter (where p.c is null or isnan(p.c) or isinf(p.c)) as bad_close,
       count(*) - count(distinct p.line_no) as repeated_lines,
       count(*) filter (where k.files > 1) as restated
from p left join keys k on p.ticker = k.ticker and p.d = k.d
group by p.source_file"""


def price_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per source file: rows, missing tickers, bad dates and closes, repeats, restated keys.

    Restated keys come from a grouped count of files per (ticker, date) joined
    back; every count is a grouped aggregation.
    """
    raw = market_rows(spark, root)
    p = raw.select("source_file", "line_no", "ticker", parse_date("date").alias("d"),
                   cast_close("close").alias("c"))
    ticker_ok = F.col("ticker").isNotNull() & (F.trim("ticker") != "")
    keys = (p.where(ticker_ok & F.col("d").isNotNull()).groupBy("ticker", "d")
            .agg(F.count_distinct("source_file").alias("_files")))
    joined = p.join(keys, ["ticker", "d"], "left")
    return joined.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(~ticker_ok | F.col("ticker").isNull(), 1)).alias("missing_ticker"),
        F.count(F.when(F.col("d").isNull(), 1)).alias("bad_date"),
        F.count(F.when(~is_finite("c"), 1)).alias("bad_close"),
        (F.count(F.lit(1)) - F.count_distinct("line_no")).alias("repeated_lines"),
        F.count(F.when(F.col("_files") > 1, 1)).alias("restated"))


# --- indexing, splitting, scaling ---------------------------------------------

ROW_INDEX_SQL = f"select series_id, idx, date, close, source_file, line_no from ({INDEXED_BARS_SQL}) i"


def row_index(spark: SparkSession, root: str) -> DataFrame:
    """Dense 0-based chronological index per series."""
    return ops.row_index(clean_bars(spark, root)).select(
        "series_id", "idx", "date", "close", "source_file", "line_no")


CHRONOLOGICAL_SORT_SQL = f"""
select row_number() over (order by series_id, date, loaded_at, source_file, line_no) - 1 as pos,
       series_id, date, close
from ({CLEAN_BARS_SQL}) c"""


def chronological_sort(spark: SparkSession, root: str) -> DataFrame:
    """All clean rows in one global order with an explicit 0-based position."""
    return ops.chronological_sort(clean_bars(spark, root)).select("pos", "series_id", "date", "close")


SPLIT_SIZES_SQL = f"""
select series_id, n, floor(n * 0.7::double)::bigint as train_size,
       floor(n * 0.15::double)::bigint as val_size,
       n - floor(n * 0.7::double)::bigint - floor(n * 0.15::double)::bigint as test_size
from (select series_id, count(*) as n from ({CLEAN_BARS_SQL}) c group by series_id) s"""


def split_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Rows per series and the sizes of its train, validation and test splits."""
    return ops.split_sizes(clean_bars(spark, root))


CHRONOLOGICAL_SPLIT_SQL = f"select series_id, idx, split from ({PREPARED_ROWS_SQL}) p"


def chronological_split(spark: SparkSession, root: str) -> DataFrame:
    """Each row's split by chronological position: 70% train, 15% validation, rest test."""
    return ops.chronological_split(clean_bars(spark, root)).select("series_id", "idx", "split")


MINMAX_FIT_SQL = f"""
select series_id, min(close) as lo, max(close) as hi, count(*) as n
from ({CLEAN_BARS_SQL}) c group by series_id"""


def minmax_fit(spark: SparkSession, root: str) -> DataFrame:
    """Per-series scaler over all clean rows."""
    return ops.minmax_fit(clean_bars(spark, root))


MINMAX_FIT_TRAIN_SQL = f"""
select series_id, min(close) as lo, max(close) as hi, count(*) as n_train
from ({PREPARED_ROWS_SQL}) p where split = 'train' group by series_id"""


def minmax_fit_train(spark: SparkSession, root: str) -> DataFrame:
    """Per-series scaler over train rows only."""
    return ops.minmax_fit_train(prepared_rows(spark, root))


MINMAX_TRANSFORM_SQL = f"select series_id, idx, close, scaled from ({PREPARED_ROWS_SQL}) p"


def minmax_transform(spark: SparkSession, root: str) -> DataFrame:
    """Every clean close scaled into [0, 1] by its series' min and max."""
    return prepared_rows(spark, root).select("series_id", "idx", "close", "scaled")


MINMAX_INVERSE_SQL = f"""
select series_id, idx, scaled, case when hi = lo then lo else scaled * (hi - lo) + lo end as restored
from (select *, min(close) over (partition by series_id) as lo,
             max(close) over (partition by series_id) as hi from ({PREPARED_ROWS_SQL}) p) s"""


def minmax_inverse(spark: SparkSession, root: str) -> DataFrame:
    """Scaled closes mapped back to prices with the series scaler."""
    restored = ops.unscale_value(F.col("scaled"), F.col("lo"), F.col("hi"))
    return prepared_rows(spark, root).select("series_id", "idx", "scaled", restored.alias("restored"))


def prepare_price_splits(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned, per-series min-max scaled closes with a chronological 70/15/15 split.

    The rows are written partitioned by split (overwriting) beside the
    per-series scaler, under a fresh folder of the shared checkpoint folder,
    and returned as read back.
    """
    target = scratch_path(spark, "price_splits")
    datasets.write_price_splits(prepared_rows(spark, root), target)
    return datasets.read_price_splits(spark, target)


def write_price_splits(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the prepared rows by split (replacing earlier output) and read them back."""
    target = target or scratch_path(spark, "price_splits")
    datasets.write_price_splits(prepared_rows(spark, root), target)
    return datasets.read_price_splits(spark, target)


READ_PRICE_SPLIT_SQL = f"select series_id, date, idx, close, scaled from ({PREPARED_ROWS_SQL}) p where split = 'validation'"


def read_price_split(spark: SparkSession, root: str, split: str = "validation") -> DataFrame:
    """Prepare and store the dataset, then load one split from its own folder."""
    target = scratch_path(spark, "price_splits")
    datasets.write_price_splits(prepared_rows(spark, root), target)
    return datasets.read_price_split(spark, target, split)


# --- smoothing and look-back samples ------------------------------------------

ROLLING_MEAN_SQL = f"""
select series_id, idx, close,
       case when idx >= 4 then avg(close) over (partition by series_id order by idx
                                                rows between 4 preceding and current row) end as mean5
from ({INDEXED_BARS_SQL}) i"""


def rolling_mean_close(spark: SparkSession, root: str) -> DataFrame:
    """Trailing five-row mean close per series, null until five rows exist."""
    indexed = ops.row_index(clean_bars(spark, root))
    return ops.rolling_mean(indexed, "close", 5, "mean5").select("series_id", "idx", "close", "mean5")


BACKFILL_SQL = f"""
with p as (select * from ({PROJECTED_PRICES_SQL}) x where series_id is not null and date is not null),
i as (select *, row_number() over (partition by series_id order by date, loaded_at, source_file, line_no) - 1 as idx,
             case when close is not null and not isnan(close) then close end as usable from p)
select series_id, idx, date, case when isnan(close) then null else close end as close,
       first_value(usable ignore nulls) over (partition by series_id order by idx
                                        rows between current row and unbounded following) as filled
from i"""


def backfill_close(spark: SparkSession, root: str) -> DataFrame:
    """Junk closes filled with the series' next usable close; rows with a date are kept."""
    projected = ops.project_prices(market_rows(spark, root))
    dated = projected.where(F.col("series_id").isNotNull() & F.col("date").isNotNull())
    indexed = ops.row_index(dated)
    filled = ops.backfill(indexed, "close", "filled")
    return filled.select("series_id", "idx", "date",
                         F.when(~F.isnan("close"), F.col("close")).alias("close"), "filled")


SMOOTHED_SQL = f"""
select series_id, idx,
       first_value(mean5 ignore nulls) over (partition by series_id order by idx
                                       rows between current row and unbounded following) as smoothed
from ({ROLLING_MEAN_SQL}) r"""


def smoothed_close(spark: SparkSession, root: str) -> DataFrame:
    """Five-row trailing mean with the first rows backfilled by the first full mean."""
    indexed = ops.row_index(clean_bars(spark, root))
    return ops.smoothed(indexed, "close", 5).select("series_id", "idx", "smoothed")


SEQUENCE_WINDOWS_SQL = f"""
select series_id, split, idx, x, y from (
  select series_id, split, idx, scaled as y,
         list(scaled) over (partition by series_id, split order by idx
                            rows between 60 preceding and 1 preceding) as x
  from ({PREPARED_ROWS_SQL}) p) s
where len(x) = 60"""


def sequence_windows(spark: SparkSession, root: str, lookback: int = win_ops.LOOKBACK) -> DataFrame:
    """Supervised samples: previous 60 scaled closes of the same split, and the target."""
    return win_ops.sequence_windows(prepared_rows(spark, root), lookback).select(
        "series_id", "split", "idx", "x", "y")


LAST_KNOWN_CLOSE_SQL = f"""
select series_id, idx, last_known, last_known_scaled from (
  select series_id, idx,
         lag(close) over w as last_known, lag(scaled) over w as last_known_scaled,
         count(*) over (w rows between 60 preceding and 1 preceding) as have
  from ({PREPARED_ROWS_SQL}) p
  window w as (partition by series_id, split order by idx)) s
where have = 60"""


def last_known_close(spark: SparkSession, root: str, lookback: int = win_ops.LOOKBACK) -> DataFrame:
    """Last input of each look-back sample, raw and scaled."""
    return win_ops.last_known_close(prepared_rows(spark, root), lookback)


TRAILING_MEAN_EVAL_SQL = f"""
with v as (
  select series_id, idx, close as actual,
         avg(close) over (w rows between 60 preceding and 1 preceding) as predicted,
         count(*) over (w rows between 60 preceding and 1 preceding) as have,
         lag(close) over w as last_known
  from ({PREPARED_ROWS_SQL}) p where split = 'validation'
  window w as (partition by series_id order by idx))
select series_id, count(*) as n_windows, sqrt(avg((actual - predicted) ^ 2)) as rmse,
       avg(abs(actual - predicted)) as mae,
       avg(case when (predicted > last_known) = (actual > last_known) then 1.0 else 0.0 end) as direction_accuracy
from v where have = 60 group by series_id"""


def trailing_mean_forecast_eval(spark: SparkSession, root: str, lookback: int = win_ops.LOOKBACK) -> DataFrame:
    """Validation RMSE, MAE and direction accuracy of a 60-day trailing-mean forecast."""
    return fc_ops.trailing_mean_forecast_eval(prepared_rows(spark, root), lookback)


# --- keyed daily closes -------------------------------------------------------

def merge_daily_closes(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Upsert every raw row into a keyed daily close table and return the table.

    The table lives under ``table`` (a fresh folder of the shared checkpoint
    folder by default).  Merging is idempotent: running it again on the same
    rows leaves the table unchanged.
    """
    from tradewind.operators.merge import merge_into_table
    table = table or scratch_path(spark, "daily_closes")
    merge_into_table(spark, clean_bars(spark, root), table)
    return spark.read.parquet(table).select("series_id", "date", "close", "source_file", "line_no", "loaded_at")


BUY_AND_HOLD_SQL = f"""
select series_id, date, close, close - first(close) over (partition by series_id order by date) as hold_profit
from ({MERGED_BARS_SQL}) m"""


def buy_and_hold_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Profit of one unit held from each series' first merged close."""
    return latest_ops.buy_and_hold(merged_bars(spark, root))


READINESS_SQL = f"""
with b as (select series_id, count(*) as n, min(date) as first_date, max(date) as last_date
           from ({MERGED_BARS_SQL}) m group by series_id)
select i.instrument_id, i.ticker, coalesce(b.n, 0) as n_bars, b.first_date, b.last_date,
       greatest(floor(coalesce(b.n, 0) * 0.15::double) - 60, 0)::bigint as val_windows,
       coalesce(b.n, 0) >= 62 as ready
from instruments i left join b on i.ticker = b.series_id"""


def series_backtest_readiness(spark: SparkSession, root: str) -> DataFrame:
    """Per listed instrument: clean history length, span, and whether it can be windowed."""
    instruments = read_table(spark, root, "instruments")
    stats = merged_bars(spark, root).groupBy("series_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    joined = instruments.join(stats, instruments["ticker"] == stats["series_id"], "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    val_windows = F.greatest(F.floor(n.cast("double") * F.lit(0.15)) - F.lit(win_ops.LOOKBACK), F.lit(0))
    return joined.select("instrument_id", "ticker", n.alias("n_bars"), "first_date", "last_date",
                         val_windows.cast("long").alias("val_windows"),
                         (n >= win_ops.LOOKBACK + 2).alias("ready"))
