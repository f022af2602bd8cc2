"""Every job with a SQL statement of its result matches that statement on the sf0.01 tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same
from tradewind.plans import agents, forecasting, prices, trading

CASES = [
    (prices.project_prices, prices.PROJECTED_PRICES_SQL),
    (prices.clean_daily_bars, prices.CLEAN_BARS_SQL),
    (prices.quarantine_bad_price_rows, prices.QUARANTINE_SQL),
    (prices.parse_trade_date, prices.PARSE_DATE_SQL),
    (prices.cast_close_price, prices.CAST_CLOSE_SQL),
    (prices.price_quality_report, prices.PRICE_QUALITY_SQL),
    (prices.row_index, prices.ROW_INDEX_SQL),
    (prices.chronological_sort, prices.CHRONOLOGICAL_SORT_SQL),
    (prices.split_sizes, prices.SPLIT_SIZES_SQL),
    (prices.chronological_split, prices.CHRONOLOGICAL_SPLIT_SQL),
    (prices.minmax_fit, prices.MINMAX_FIT_SQL),
    (prices.minmax_fit_train, prices.MINMAX_FIT_TRAIN_SQL),
    (prices.minmax_transform, prices.MINMAX_TRANSFORM_SQL),
    (prices.minmax_inverse, prices.MINMAX_INVERSE_SQL),
    (prices.prepare_price_splits, prices.PREPARED_ROWS_SQL),
    (prices.write_price_splits, prices.PREPARED_ROWS_SQL),
    (prices.read_price_split, prices.READ_PRICE_SPLIT_SQL),
    (prices.rolling_mean_close, prices.ROLLING_MEAN_SQL),
    (prices.backfill_close, prices.BACKFILL_SQL),
    (prices.smoothed_close, prices.SMOOTHED_SQL),
    (prices.last_known_close, prices.LAST_KNOWN_CLOSE_SQL),
    (prices.trailing_mean_forecast_eval, prices.TRAILING_MEAN_EVAL_SQL),
    (prices.merge_daily_closes, prices.MERGED_BARS_SQL),
    (prices.buy_and_hold_baseline, prices.BUY_AND_HOLD_SQL),
    (prices.series_backtest_readiness, prices.READINESS_SQL),
    (trading.latest_signals, trading.LATEST_SIGNALS_SQL),
    (trading.backtest_signals, trading.BACKTEST_SIGNALS_SQL),
    (trading.positions, trading.POSITIONS_SQL),
    (trading.trade_rewards, trading.TRADE_REWARDS_SQL),
    (trading.total_profit, trading.TOTAL_PROFIT_SQL),
    (trading.publish_profit_report, trading.PROFIT_REPORT_SQL),
    (trading.profit_curve, trading.PROFIT_CURVE_SQL),
    (trading.signal_turnover, trading.SIGNAL_TURNOVER_SQL),
    (trading.strategy_drawdown, trading.STRATEGY_DRAWDOWN_SQL),
    (trading.state_vectors, trading.STATE_VECTORS_SQL),
    (trading.ledger_transitions, trading.LEDGER_TRANSITIONS_SQL),
    (forecasting.latest_forecasts, forecasting.LATEST_FORECASTS_SQL),
    (forecasting.forecast_vs_actual, forecasting.FORECAST_VS_ACTUAL_SQL),
    (forecasting.forecast_rmse, forecasting.FORECAST_RMSE_SQL),
    (forecasting.forecast_mae, forecasting.FORECAST_MAE_SQL),
    (forecasting.forecast_bias, forecasting.FORECAST_BIAS_SQL),
    (forecasting.trend_label, forecasting.TREND_LABEL_SQL),
    (forecasting.trend_accuracy, forecasting.TREND_ACCURACY_SQL),
    (forecasting.trend_preview, forecasting.TREND_PREVIEW_SQL),
    (forecasting.forecast_trend_confusion, forecasting.TREND_CONFUSION_SQL),
    (forecasting.forecasts_as_known, forecasting.FORECASTS_AS_KNOWN_SQL),
    (agents.greedy_action, agents.GREEDY_ACTION_SQL),
    (agents.epsilon_greedy_action, agents.EPSILON_GREEDY_SQL),
    (agents.epsilon_schedule, agents.EPSILON_SCHEDULE_SQL),
    (agents.td_target, agents.TD_TARGET_SQL),
    (agents.td_loss, agents.TD_LOSS_SQL),
    (agents.recent_transitions, agents.RECENT_TRANSITIONS_SQL),
    (agents.sample_transitions, agents.SAMPLE_TRANSITIONS_SQL),
    (agents.learning_curve, agents.LEARNING_CURVE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, root, duck, job, sql):
    assert_same(job(spark, root), duck, sql)
