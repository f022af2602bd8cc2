"""Operators behind the reports on daily closes.

``bars`` are merged daily closes: one row per ``series_id`` and ``date``.  A
series has at most one bar per calendar day, which bounds every window here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewind.functions.parsing import cast_close, is_finite, parse_date
from tradewind.operators import backtest as bt
from tradewind.operators.chunks import dense_index
from tradewind.operators.latest import latest_by
from tradewind.operators.prices import ROW_ORDER, month_bucket, scale_value

# Bars on each side that tell what a close should be near to, and how far off a spike is.
NEIGHBOURS = 5
SPIKE_FACTOR = 10

FEATURES = ["open", "high", "low", "close", "volume"]


def price_spikes(bars: DataFrame, neighbours: int = NEIGHBOURS, factor: float = SPIKE_FACTOR) -> DataFrame:
    """Bars far above or below ``typical``, the median of their neighbours without themselves."""
    w = Window.partitionBy("series_id").orderBy("date")
    around = F.array_sort(F.concat(F.collect_list("close").over(w.rowsBetween(-neighbours, -1)),
                                   F.collect_list("close").over(w.rowsBetween(1, neighbours))))
    n = F.size("_around")
    lower = F.get("_around", F.floor((n - 1) / 2).cast("int"))
    upper = F.get("_around", F.floor(n / 2).cast("int"))
    return (bars.select("series_id", "date", "close", around.alias("_around"))
            .select("series_id", "date", "close", ((lower + upper) / 2).alias("typical"))
            .where((F.col("close") > factor * F.col("typical")) | (F.col("close") < F.col("typical") / factor)))


def close_revisions(clean: DataFrame) -> DataFrame:
    """Versions of each daily close: loads in a row that agree form one version.

    Of the rows loaded at one moment, the last line of the last file counts.
    """
    known = latest_by(clean, ["series_id", "date", "loaded_at"], ["source_file", "line_no"], ["close"])
    w = Window.partitionBy("series_id", "date").orderBy("loaded_at")
    return (known.withColumn("_before", F.lag("close").over(w))
            .where(~F.col("close").eqNullSafe(F.col("_before")))
            .select("series_id", "date", "close", F.col("loaded_at").alias("valid_from"),
                    F.lead("loaded_at").over(w).alias("valid_to")))


def extended_closes(bars: DataFrame, feed_bars: DataFrame) -> DataFrame:
    """Closes of the files, and of the trade feed for the days that the files lack."""
    files = bars.select("series_id", "date", F.col("close").alias("_file"))
    feed = feed_bars.select(F.col("symbol").alias("series_id"), F.col("trade_date").alias("date"), F.col("close").alias("_feed"))
    return files.join(feed, ["series_id", "date"], "full").select(
        "series_id", "date", F.coalesce("_file", "_feed").alias("close"),
        F.when(F.col("_file").isNotNull(), "file").otherwise("feed").alias("source"))


def profit_by_market(ledger: DataFrame, instruments: DataFrame) -> DataFrame:
    """Profits of a backtest ledger by strategy and market; unlisted series have a null market.

    Of instruments that share a ticker, the one updated last tells the market.
    """
    market = ["currency", "exchange", "asset_class"]
    listed = latest_by(instruments, ["ticker"], ["updated_at", "instrument_id"], market)
    series = ledger.groupBy(*bt.SPAN_KEYS).agg(
        F.sum("reward").alias("_profit"), F.count(F.when(F.col("closed"), 1)).alias("_trades"),
        (F.max_by("close", "date") - F.min_by("close", "date")).alias("_held"))
    return (series.join(listed.withColumnRenamed("ticker", "series_id"), "series_id", "left")
            .groupBy("strategy", *market).agg(
                F.count(F.lit(1)).alias("series"), F.sum("_trades").alias("trades"),
                F.sum("_profit").alias("profit_policy"), F.sum("_held").alias("profit_baseline")))


def weekday_number(day: Column) -> Column:
    """Number of Mondays to Fridays from Monday, 1 January 1900 up to the day before ``day``."""
    days = F.datediff(day, F.lit("1900-01-01").cast("date"))
    return (F.floor(days / 7) * 5 + F.least(F.pmod(days, F.lit(7)), F.lit(5))).cast("long")


def series_gaps(instruments: DataFrame, bars: DataFrame) -> DataFrame:
    """Trading days (Monday to Friday) of each instrument's listed span that have no bar.

    ``holes`` are those between its first and last bar, ``longest_hole`` the most
    in a row.  Weekdays are numbered, so that gaps follow from differences between
    successive bars and no calendar is built.  A span without an end runs to the
    latest of all bars.
    """
    latest = bars.agg(F.date_add(F.max("date"), 1).alias("_latest"))
    end = F.coalesce(F.to_date("delisted_on"), F.col("_latest"))
    # The aggregate is a single row.
    spans = instruments.join(F.broadcast(latest)).select(
        "instrument_id", "ticker", F.to_date("listed_on").alias("_from"), end.alias("_to"))
    weekdays = bars.where(F.weekday("date") < 5).select(F.col("series_id").alias("_series"), "date")
    inside = (F.col("ticker") == F.col("_series")) & (F.col("date") >= F.col("_from")) & (F.col("date") < F.col("_to"))
    w = Window.partitionBy("instrument_id").orderBy("date")
    number = weekday_number(F.col("date"))
    used = (spans.join(weekdays, inside).select("instrument_id", (number - F.lag(number).over(w) - 1).alias("_gap"))
            .groupBy("instrument_id").agg(F.count(F.lit(1)).alias("_used"), F.sum("_gap").alias("_holes"),
                                          F.max("_gap").alias("_longest")))
    or_zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
    days = F.coalesce(F.greatest(weekday_number(F.col("_to")) - weekday_number(F.col("_from")), F.lit(0)), F.lit(0))
    return spans.join(used, "instrument_id", "left").select(
        "instrument_id", "ticker", days.cast("long").alias("trading_days"),
        (days - or_zero("_used")).cast("long").alias("missing"),
        or_zero("_holes").alias("holes"), or_zero("_longest").alias("longest_hole"))


def feature_vectors(raw: DataFrame) -> DataFrame:
    """Rows whose five values are finite numbers, as vectors numbered per series.

    ``scaled`` maps each element to its range within the series; 0.5 if it is constant.
    """
    typed = raw.select(F.col("ticker").alias("series_id"), parse_date("date").alias("date"),
                       *[cast_close(c).alias(c) for c in FEATURES], "loaded_at", "source_file", "line_no")
    usable = F.col("series_id").isNotNull() & F.col("date").isNotNull()
    for c in FEATURES:
        usable &= is_finite(c)
    kept = typed.where(usable)
    ranges = kept.groupBy("series_id").agg(*[F.min(c).alias(f"_lo_{c}") for c in FEATURES],
                                           *[F.max(c).alias(f"_hi_{c}") for c in FEATURES])
    scaled = F.array(*[scale_value(F.col(c), F.col(f"_lo_{c}"), F.col(f"_hi_{c}")) for c in FEATURES])
    return (dense_index(kept, ["series_id"], ROW_ORDER, month_bucket()).join(ranges, "series_id")
            .select("series_id", "idx", "date", F.array(*FEATURES).alias("features"), scaled.alias("scaled"))
            .withColumn("scaled_close", F.col("scaled")[FEATURES.index("close")]))
