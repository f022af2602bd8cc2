"""Keep the latest version of each key: restated bars, re-emitted signals, re-run forecasts.

The winner of each key is found by ``max(struct(order..., payload...))`` in a
grouped aggregation.  Unlike a ``row_number`` window, the aggregation combines
partially on the map side, so a key with millions of versions never has to
fit, sorted, into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.operators.prices import clean_bars_from_raw


def latest_by(df: DataFrame, keys: list[str], order: list[str], keep: list[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    ``keep`` are the payload columns to return.  Rows equal in ``order`` are
    copies of each other (or any of them may win).
    """
    payload = [c for c in keep if c not in order and c not in keys]
    best = F.max(F.struct(*[F.col(c) for c in order + payload])).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + payload])


def merged_bars(clean: DataFrame) -> DataFrame:
    """Keyed daily closes: per (series, date) the clean row loaded last.

    Ties are broken by the greater ``source_file`` and then ``line_no``.  Only
    clean rows compete, so an invalid later close never erases a valid one.
    """
    return latest_by(clean, ["series_id", "date"], ["loaded_at", "source_file", "line_no"], ["close"]) \
        .select("series_id", "date", "close", "source_file", "line_no", "loaded_at")


def merged_bars_from_raw(raw: DataFrame) -> DataFrame:
    return merged_bars(clean_bars_from_raw(raw))


def latest_signals(signal_log: DataFrame) -> DataFrame:
    """One effective action per (strategy, ticker, bar day): the latest emission.

    Latest means greatest ``emitted_at``, then greatest ``signal_id``.  The
    action is kept as logged, even when null or out of range.
    """
    df = signal_log.select("strategy", F.col("ticker").alias("series_id"), "bar_date",
                           "action", "emitted_at", "signal_id")
    return latest_by(df, ["strategy", "series_id", "bar_date"], ["emitted_at", "signal_id"], ["action"]) \
        .select("strategy", "series_id", "bar_date", "action", "emitted_at", "signal_id")


def latest_forecasts(forecast_log: DataFrame) -> DataFrame:
    """One forecast per (model, ticker, target day): the one written last.

    Latest means greatest ``made_at``, then greatest ``forecast_id``.  The
    winner is kept even when its prediction is null or NaN.
    """
    df = forecast_log.select("model_id", F.col("ticker").alias("series_id"), "target_date",
                             "predicted_close", "made_at", "forecast_id")
    return latest_by(df, ["model_id", "series_id", "target_date"], ["made_at", "forecast_id"],
                     ["predicted_close"]) \
        .select("model_id", "series_id", "target_date", "predicted_close", "made_at", "forecast_id")


def buy_and_hold(bars: DataFrame) -> DataFrame:
    """Profit of one unit bought at each series' first close, on every bar."""
    first_close = bars.groupBy("series_id").agg(
        F.min_by("close", "date").alias("_first_close"))
    return (bars.join(first_close, "series_id")
            .select("series_id", "date", "close",
                    (F.col("close") - F.col("_first_close")).alias("hold_profit")))
