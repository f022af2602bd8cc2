"""Look-back samples: the previous ``L`` values of a series as an array.

Samples are built with a sliding ``collect_list`` frame, so a row never
needs a self-join.  Frames run per chunk of consecutive rows with the
look-back copied across chunk edges, so a long series spreads over tasks.  The output is ``L``
times the input, so arrays are built after the last shuffle and only where a
model consumes them; scalar summaries of a window use ``avg``/``lag`` frames
instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewind.functions.parsing import is_number
from tradewind.operators.chunks import chunk_window, dense_index, own_rows, with_halo

# Look-back length of the forecaster and of the policy state.
LOOKBACK = 60

# Forecasting model whose predictions complete the policy state.
STATE_MODEL = "lstm64_e10"


def sequence_windows(prepared: DataFrame, lookback: int = LOOKBACK, value: str = "scaled",
                     keep_last_close: bool = False, partitions: int | None = None) -> DataFrame:
    """Supervised samples: ``x`` = previous ``lookback`` values of the same series
    and split (oldest first), ``y`` = the row's own value.

    Windows never cross splits, so each split yields ``max(size - L, 0)``
    samples.  With ``keep_last_close`` the raw close of the previous row is
    kept as ``last_known``.  ``partitions`` deals the samples out over that many
    partitions, for models that work long on few bytes; else Spark may join them.
    """
    staged = with_halo(prepared, lookback)
    if partitions:
        staged = staged.repartition(partitions, "series_id", "split", "_chunk")
    w = chunk_window(["series_id", "split"])
    frame = w.rowsBetween(-lookback, -1)
    cols = ["series_id", "split", "idx", "_chunk", "_own",
            F.collect_list(value).over(frame).alias("x"),
            F.col(value).alias("y")]
    if keep_last_close:
        cols.append(F.lag("close").over(w).alias("last_known"))
    windows = own_rows(staged.select(*cols))
    return windows.where(F.size("x") == lookback)


def last_known_close(prepared: DataFrame, lookback: int = LOOKBACK) -> DataFrame:
    """Last input of each sample: the previous row's raw close and its scaled value."""
    samples = sequence_windows(prepared, lookback, keep_last_close=True)
    return samples.select("series_id", "idx", "last_known",
                          F.element_at("x", -1).alias("last_known_scaled"))


def index_bars(bars: DataFrame) -> DataFrame:
    """Number keyed bars per series by date from 0 (counted per month, then offset)."""
    return dense_index(bars, ["series_id"], ["date"], F.trunc("date", "month"))


def state_forecasts(forecasts: DataFrame, model: str = STATE_MODEL) -> DataFrame:
    """The chosen model's usable forecast per series and day, as ``forecast``."""
    return (forecasts.where((F.col("model_id") == model) & is_number("predicted_close"))
            .select("series_id", F.col("target_date").alias("date"), F.col("predicted_close").alias("forecast")))


def state_vectors(bars: DataFrame, forecasts: DataFrame | None, lookback: int = LOOKBACK,
                  model: str = STATE_MODEL, keep_close: bool = False) -> DataFrame:
    """Policy state per series and day: previous ``lookback`` closes, then the forecast.

    The forecast is the chosen model's prediction for that series and day, or
    0.0 when missing, null or NaN (or when no forecast table is given).
    Only bars with ``idx >= lookback`` get a state.  With ``keep_close`` the
    day's own close is kept (the fill price of a trade on that day).
    """
    indexed = with_halo(index_bars(bars.select("series_id", "date", "close")), lookback)
    frame = chunk_window(["series_id"]).rowsBetween(-lookback, -1)
    windows = (own_rows(indexed.select("series_id", "idx", "date", "close", "_chunk", "_own",
                                       F.collect_list("close").over(frame).alias("_x")))
               .where(F.col("idx") >= lookback))
    if forecasts is not None:
        windows = windows.join(state_forecasts(forecasts, model), ["series_id", "date"], "left")
        forecast = F.coalesce("forecast", F.lit(0.0))
    else:
        forecast = F.lit(0.0)
    extra = ["close"] if keep_close else []
    return windows.select("series_id", "idx", "date", *extra,
                          F.concat(F.col("_x"), F.array(forecast)).alias("state"))
