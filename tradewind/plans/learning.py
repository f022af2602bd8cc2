"""Jobs that train, save, restore and apply the forecaster and the trading policy.

Each job takes ``(spark, root)`` and returns a DataFrame.  Models train
data-parallel on Spark (see ``tradewind.models.trainer``); their weights and
working tables live under fresh folders of the shared checkpoint folder.
Training results depend on the seeds, so these jobs are checked by their
laws and shapes rather than by fixed values.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewind.functions.trend import trend_label
from tradewind.models import forecaster as fc
from tradewind.models import policy as pol
from tradewind.models.nn import LSTMRegressor, relative_state
from tradewind.models.trainer import TrainConfig, partitions_for_work, single_threaded_workers
from tradewind.operators import experience as exp_ops
from tradewind.operators import windows as win_ops
from tradewind.operators.forecasts import score_samples
from tradewind.operators.latest import latest_forecasts
from tradewind.operators.prices import scale_value, unscale_value
from tradewind.plans.prices import merged_bars, prepared_rows
from tradewind.session import scratch_path
from tradewind.sources import models as model_store
from tradewind.sources.tables import read_table

LOOKBACK = win_ops.LOOKBACK
FORECASTER_ID = "lstm64"


def _windows(spark: SparkSession, root: str, lookback: int = LOOKBACK):
    prepared = prepared_rows(spark, root)
    windows = win_ops.sequence_windows(prepared, lookback, keep_last_close=True, partitions=partitions_for_work(spark, 4))
    return prepared, windows


# Fitted models of this process, keyed by the rows they were fitted on and their
# settings.  Training is seeded and does not depend on partitioning, so the same
# rows always give the same model; changed rows give another key.
_FITTED: dict[tuple, object] = {}


def _content(*tables: DataFrame) -> tuple:
    """A fingerprint of the rows of tables, whatever their order."""
    return tuple(tuple(t.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*t.columns).cast("decimal(38,0)"))).first()) for t in tables)


def fit_forecaster(spark: SparkSession, root: str, lookback: int = LOOKBACK, hidden: int = 64,
                   epochs: int = 10, batch_size: int = 32):
    prepared, windows = _windows(spark, root, lookback)
    windows = windows.checkpoint(eager=True)
    key = ("lstm", _content(read_table(spark, root, "market_csv")), lookback, hidden, epochs, batch_size)
    fitted = _FITTED.get(key)
    if fitted is None:
        train = windows.where(F.col("split") == "train")
        val = windows.where(F.col("split") == "validation")
        fitted = fc.fit_forecaster(spark, train, val, lookback, hidden=hidden,
                                   config=TrainConfig(epochs=epochs, batch_size=batch_size))
        _FITTED[key] = fitted
    return prepared, windows, fitted


def lstm_fit(spark: SparkSession, root: str) -> DataFrame:
    """Train the 2 x 64 LSTM on train windows; train and validation loss per epoch."""
    _, _, fitted = fit_forecaster(spark, root)
    return fc.history_frame(spark, fitted)


def lstm_predict(spark: SparkSession, root: str) -> DataFrame:
    """One next-close forecast per look-back window, scaled and in prices."""
    prepared, windows, fitted = fit_forecaster(spark, root)
    scored = fc.predict_windows(spark, fitted, windows)
    scaler = prepared.groupBy("series_id").agg(F.first("lo").alias("lo"), F.first("hi").alias("hi"))
    return (scored.join(scaler, "series_id")
            .select("series_id", "split", "idx", "predicted_scaled",
                    unscale_value(F.col("predicted_scaled"), F.col("lo"), F.col("hi")).alias("predicted")))


def _save_forecaster(spark: SparkSession, root: str) -> tuple[str, fc.FittedForecaster]:
    prepared, _, fitted = fit_forecaster(spark, root)
    path = scratch_path(spark, "forecaster")
    scaler = prepared.groupBy("series_id").agg(F.first("lo").alias("lo"), F.first("hi").alias("hi"))
    model_store.save_model(spark, path, FORECASTER_ID, "lstm", fitted.lookback, fitted.model.layout,
                           fitted.weights, scaler)
    return path, fitted


def save_model(spark: SparkSession, root: str) -> DataFrame:
    """Train and persist the forecaster's weights, lookback and scaler; list what was stored."""
    path, _ = _save_forecaster(spark, root)
    return model_store.weights_summary(spark, path)


def load_model(spark: SparkSession, root: str) -> DataFrame:
    """Restore saved weights and scaler; report the lookback and the restored tensors.

    ``max_abs_diff`` compares each restored tensor with the trained one (0 when
    the round trip is exact).
    """
    path, fitted = _save_forecaster(spark, root)
    restored = model_store.load_model(spark, path, LSTMRegressor(hidden=64).layout)
    trained = fitted.model.layout.unpack(fitted.weights)
    back = fitted.model.layout.unpack(restored.weights)
    rows = [(restored.model_id, restored.kind, restored.lookback, name, int(back[name].size),
             float(abs(back[name] - trained[name]).max()))
            for name, _ in fitted.model.layout.tensors]
    scaler_rows = model_store.read_scaler(spark, path).count()
    out = spark.createDataFrame(rows, "model_id string, kind string, lookback int, tensor string, "
                                      "n_values long, max_abs_diff double")
    return out.withColumn("scaler_series", F.lit(scaler_rows).cast("long"))


def train_lstm_forecaster(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Train one forecaster per series; validation RMSE, MAE and direction accuracy in prices.

    The models are stored at ``path`` as one table keyed by series: weights, the
    lookback they expect, and training and validation loss per epoch.
    """
    path = path or os.path.join(scratch_path(spark, "forecasters"), "models")
    fc.fit_series_forecasters(prepared_rows(spark, root), LOOKBACK).write.parquet(path)
    return fc.series_scores(spark.read.parquet(path))


def evaluate_saved_forecaster(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Score the forecasters stored at ``path`` on the untouched test split, without training.

    ``naive_rmse`` and ``naive_mae`` are the errors of forecasting that the close stays as it is.
    """
    samples = fc.saved_forecasts(prepared_rows(spark, root), spark.read.parquet(path))
    missed = F.col("actual") - F.col("last_known")
    return score_samples(samples, F.sqrt(F.avg(missed * missed)).alias("naive_rmse"), F.avg(F.abs(missed)).alias("naive_mae"))


def forecast_lstm_vs_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Per series, validation RMSE and MAE of the trained LSTM beside the 60-day
    trailing-mean forecast on the same samples, and whether the model wins.

    Both forecasts are scored on the validation rows that have 60 earlier
    validation rows, in price units.
    """
    from tradewind.operators.forecasts import trailing_mean_samples
    prepared, windows, fitted = fit_forecaster(spark, root)
    val = windows.where(F.col("split") == "validation")
    scored = fc.predict_windows(spark, fitted, val)
    scaler = prepared.groupBy("series_id").agg(F.first("lo").alias("lo"), F.first("hi").alias("hi"))
    model = (scored.join(scaler, "series_id")
             .select("series_id", "idx",
                     unscale_value(F.col("predicted_scaled"), F.col("lo"), F.col("hi")).alias("lstm")))
    base = trailing_mean_samples(prepared, LOOKBACK).select("series_id", "idx", "actual",
                                                             F.col("predicted").alias("baseline"))
    both = base.join(model, ["series_id", "idx"])
    e_model = F.col("actual") - F.col("lstm")
    e_base = F.col("actual") - F.col("baseline")
    out = both.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n_windows"),
        F.sqrt(F.avg(e_model * e_model)).alias("lstm_rmse"),
        F.sqrt(F.avg(e_base * e_base)).alias("baseline_rmse"),
        F.avg(F.abs(e_model)).alias("lstm_mae"),
        F.avg(F.abs(e_base)).alias("baseline_mae"))
    return out.withColumn("lstm_better", F.col("lstm_rmse") < F.col("baseline_rmse"))


# --- Q-learning over logged transitions -----------------------------------------

def _logged_replay(spark: SparkSession, root: str) -> DataFrame:
    trans = exp_ops.distinct_transitions(read_table(spark, root, "experience_log"))
    memory = exp_ops.recent_transitions(trans)
    return trans.join(memory.select("exp_id"), "exp_id", "left_semi")


def fit_logged_q(spark: SparkSession, root: str, epochs: int = 5):
    replay = _logged_replay(spark, root).withColumnRenamed("step", "idx")
    model = pol.q_network(LOOKBACK)
    init = model.init(42)
    history = []

    def on_epoch(epoch, weights, loss):
        history.append((epoch + 1, float(loss)))

    weights = pol.fit_q(spark, replay, ["agent_id", "episode", "idx"], model, init, init.copy(),
                        pol.GAMMA, TrainConfig(epochs=epochs, batch_size=32), on_epoch)
    return model, weights, history, replay


def q_fit(spark: SparkSession, root: str) -> DataFrame:
    """Regress the Q-network on TD targets of a frozen target network over each agent's
    replay memory, data-parallel; TD loss per epoch."""
    _, _, history, replay = fit_logged_q(spark, root)
    n = replay.count()
    return spark.createDataFrame(history, "epoch int, td_loss double").withColumn("samples", F.lit(n).cast("long"))


def q_values(spark: SparkSession, root: str) -> DataFrame:
    """Three action values for every logged state, from the Q-network fitted on the log."""
    model, weights, _, _ = fit_logged_q(spark, root)
    trans = exp_ops.distinct_transitions(read_table(spark, root, "experience_log"))
    score = pol.q_column(spark, model, weights)
    scored = trans.select("exp_id", "agent_id", "episode", "step", score(F.col("state")).alias("q"))
    from tradewind.functions.rl import greedy_action
    return scored.withColumn("greedy", greedy_action("q"))


# --- policy training on the daily closes -----------------------------------------

def policy_states(spark: SparkSession, root: str, lookback: int = LOOKBACK) -> DataFrame:
    """Per-day states of every series long enough to trade (n >= lookback + 2 bars)."""
    bars = merged_bars(spark, root)
    counts = bars.groupBy("series_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= lookback + 2)
    ready = bars.join(counts.select("series_id"), "series_id", "left_semi")
    forecasts = latest_forecasts(read_table(spark, root, "forecast_log"))
    return win_ops.state_vectors(ready, forecasts, lookback, keep_close=True)


def train_policies(spark: SparkSession, root: str, episodes: int = 50) -> pol.TrainedPolicies:
    key = ("dqn", _content(read_table(spark, root, "market_csv"), read_table(spark, root, "forecast_log")), episodes)
    if key not in _FITTED:
        _FITTED[key] = pol.train_policies(spark, policy_states(spark, root), scratch_path(spark, "policy"),
                                          pol.PolicyConfig(episodes=episodes))
    return _FITTED[key]


def train_dqn_policy(spark: SparkSession, root: str) -> DataFrame:
    """Deep Q-learning of a policy per series over 50 episodes: steps, profit and epsilon per episode.

    Transitions are kept as a table (one folder per episode) and each series'
    policy weights are saved beside them.
    """
    return pol.episode_results(spark, train_policies(spark, root).transitions)


def greedy_policy_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Train the policies, then backtest each greedily on its series: profit per series."""
    trained = train_policies(spark, root)
    single_threaded_workers(spark)
    return pol.greedy_backtest(policy_states(spark, root), pol.read_policies(spark, trained.policies), trained.config)


# Fewest daily closes of a series whose forecaster has a training sample: 70 % of them exceed the look-back.
MIN_SIGNAL_BARS = 88


def next_day_signals(spark: SparkSession, root: str) -> DataFrame:
    """The next trading day's forecast, trend and decision of every series with enough history.

    Both models are trained, stored and loaded again from their tables.
    """
    forecasters = os.path.join(scratch_path(spark, "forecasters"), "models")
    fc.fit_series_forecasters(prepared_rows(spark, root), LOOKBACK).write.parquet(forecasters)
    trained = train_policies(spark, root)
    return decide_next_day(merged_bars(spark, root), spark.read.parquet(forecasters),
                           pol.read_policies(spark, trained.policies), trained.config)


def decide_next_day(bars: DataFrame, forecasters: DataFrame, policies: DataFrame, config: pol.PolicyConfig,
                    hidden: int = 64, min_bars: int = MIN_SIGNAL_BARS) -> DataFrame:
    """Apply stored forecasters and policies to the latest closes of each series.

    ``action`` is the policy's best-valued one (0 hold, 1 buy, 2 sell), given the
    latest closes and the forecast.  Series with fewer than ``min_bars`` bars or
    without stored models give no row.
    """
    newest = Window.partitionBy("series_id").orderBy(F.col("date").desc())
    latest = (bars.select("series_id", "date", "close").withColumn("_age", F.row_number().over(newest))
              .where(F.col("_age") <= config.lookback).groupBy("series_id")
              .agg(F.sort_array(F.collect_list(F.struct("date", "close"))).alias("_bars")))
    ready = bars.groupBy("series_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_bars)
    inputs = (latest.join(ready.select("series_id"), "series_id")
              .join(forecasters.select("series_id", "lo", "hi", F.col("weights").alias("forecaster")), "series_id")
              .join(policies.select("series_id", F.col("weights").alias("policy")), "series_id")
              .select("series_id", F.element_at("_bars.date", -1).alias("as_of"), F.col("_bars.close").alias("closes"),
                      F.transform("_bars.close", lambda c: scale_value(c, F.col("lo"), F.col("hi"))).alias("scaled"),
                      "lo", "hi", "forecaster", "policy"))
    forecaster, network = LSTMRegressor(hidden=hidden), pol.q_network(config.lookback, config.hidden)
    single_threaded_workers(bars.sparkSession)

    def decide(rows: pd.DataFrame) -> pd.DataFrame:
        row = rows.iloc[0]
        closes, scaled = (np.array(row[c], dtype=np.float64) for c in ("closes", "scaled"))
        forecast = np.ravel(forecaster.forward(np.array(row["forecaster"]), scaled[None, :]))[0]
        predicted = row["lo"] + float(forecast) * (row["hi"] - row["lo"])
        values = network.forward(np.array(row["policy"]), relative_state(np.append(closes, predicted)[None, :]))[0]
        return pd.DataFrame({"series_id": [row["series_id"]], "as_of": [row["as_of"]], "last_close": [closes[-1]],
                             "predicted": [predicted], "action": [int(values.argmax())]})

    decided = inputs.groupBy("series_id").applyInPandas(
        decide, "series_id string, as_of date, last_close double, predicted double, action int")
    return decided.select("series_id", "as_of", "last_close", "predicted",
                          trend_label("predicted", "last_close").alias("trend"), "action")
