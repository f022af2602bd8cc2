"""How often a strategy would have earned as much with the same actions at other times."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tradewind.functions.rl import BUY, SELL
from tradewind.operators.backtest import SPAN_KEYS
from tradewind.session import ship_package

#: Profits that differ by less count as equal.
SAME_PROFIT = 1e-6


def shifted_profits(close: np.ndarray, action: np.ndarray) -> np.ndarray:
    """Profit with the actions moved 0, 1, 2, ... bars later, the last ones wrapping round to the start.

    All shifts go through the bars together, one element for each.
    """
    bars = len(action)
    entry, profit, long = np.zeros(bars), np.zeros(bars), np.zeros(bars, dtype=bool)
    twice = np.concatenate([action, action])
    for i in range(bars):
        now = twice[i + 1:i + bars + 1][::-1]
        opens, closes = (now == BUY) & ~long, (now == SELL) & long
        entry[opens] = close[i]
        profit[closes] += close[i] - entry[closes]
        long = (long | opens) & ~closes
    return profit


def luck_test(ledger: DataFrame) -> DataFrame:
    """Per strategy and series: its profit beside that of all shifts of its actions.

    ``p_value`` is the share of shifts, the true one included, that earn at least
    ``total_profit``.  The last bar of a ledger is not traded.  Ledgers of fewer
    than 3 bars, or with an infinite close, give no row.  A ledger has at most one
    bar per trading day, so one task holds it.
    """
    ship_package(ledger.sparkSession)

    def test(bars: pd.DataFrame) -> pd.DataFrame:
        bars = bars.sort_values("bar_no")
        close = bars["close"].to_numpy(dtype=float)
        rows = []
        if len(bars) >= 3 and not np.isinf(close).any():
            total, *others = shifted_profits(close[:-1], bars["action"].to_numpy()[:-1])
            as_good = sum(x > total - SAME_PROFIT for x in others)
            rows = [(*bars[SPAN_KEYS].iloc[0], total, len(others), np.mean(others), (1 + as_good) / (len(others) + 1))]
        return pd.DataFrame(rows, columns=[*SPAN_KEYS, "total_profit", "shifts", "mean_shifted", "p_value"])

    return (ledger.select(*SPAN_KEYS, "bar_no", "close", "action").groupBy(*SPAN_KEYS)
            .applyInPandas(test, "strategy string, series_id string, total_profit double, shifts long, mean_shifted double, p_value double"))
