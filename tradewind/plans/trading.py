"""Jobs that backtest logged strategy signals on the keyed daily closes.

Each job takes ``(spark, root)`` and returns a DataFrame.  The ``*_SQL``
constants state the same results in plain SQL (DuckDB dialect) for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradewind.operators import backtest as bt
from tradewind.operators import latest as latest_ops
from tradewind.operators import luck
from tradewind.operators import windows as win_ops
from tradewind.plans.prices import MERGED_BARS_SQL, merged_bars
from tradewind.session import scratch_path
from tradewind.sources import datasets
from tradewind.sources.tables import read_table


def effective_signals(spark: SparkSession, root: str) -> DataFrame:
    return latest_ops.latest_signals(read_table(spark, root, "signal_log"))


def ledger(spark: SparkSession, root: str) -> DataFrame:
    return bt.backtest(merged_bars(spark, root), effective_signals(spark, root))


LATEST_SIGNALS_SQL = """
select strategy, ticker as series_id, bar_date, action, emitted_at, signal_id
from signal_log
qualify row_number() over (partition by strategy, ticker, bar_date
                           order by emitted_at desc, signal_id desc) = 1"""


def latest_signals(spark: SparkSession, root: str) -> DataFrame:
    """One effective action per strategy, ticker and bar day: the latest emission."""
    return effective_signals(spark, root)


# The backtest as a plain loop-free SQL statement, for comparison.
LEDGER_SQL = f"""
with m as ({MERGED_BARS_SQL}),
s as ({LATEST_SIGNALS_SQL}),
spans as (select strategy, series_id, min(bar_date) as a, max(bar_date) as b from s group by strategy, series_id),
sb as (
  select sp.strategy, m.series_id, m.date, m.close, s.action as logged,
         row_number() over (partition by sp.strategy, m.series_id order by m.date) as k,
         count(*) over (partition by sp.strategy, m.series_id) as nb
  from spans sp join m on m.series_id = sp.series_id and m.date between sp.a and sp.b
  left join s on s.strategy = sp.strategy and s.series_id = m.series_id and s.bar_date = m.date),
act as (
  select *, case when k = nb then 0 when logged in (0, 1, 2) then logged else 0 end as action
  from sb where nb >= 2),
pos as (
  select *, coalesce(last_value(case when action = 1 then 1 when action = 2 then 0 end ignore nulls)
                     over (partition by strategy, series_id order by date
                           rows between unbounded preceding and current row), 0) as position
  from act),
chg as (
  select *, coalesce(lag(position) over (partition by strategy, series_id order by date), 0) as prev
  from pos),
ent as (
  select *, last_value(case when position > prev then close end ignore nulls)
            over (partition by strategy, series_id order by date
                  rows between unbounded preceding and current row) as entry
  from chg)
select strategy, series_id, date, close, action::int as action, position::int as position,
       case when position = 1 then entry end as entry_price,
       case when position < prev then close - entry else 0.0 end as reward,
       sum(case when position < prev then close - entry else 0.0 end)
         over (partition by strategy, series_id order by date
               rows between unbounded preceding and current row) as cum_profit,
       k = nb - 1 as done,
       position < prev as closed, k, nb
from ent"""

BACKTEST_SIGNALS_SQL = f"""
select strategy, series_id, date, close, action, position, entry_price, reward, cum_profit, done
from ({LEDGER_SQL}) l"""


def backtest_signals(spark: SparkSession, root: str) -> DataFrame:
    """One ledger row per span bar: action, position, entry, reward, running profit, end flag."""
    return ledger(spark, root).select(*bt.LEDGER_COLUMNS)


POSITIONS_SQL = f"select strategy, series_id, date, action, position from ({LEDGER_SQL}) l"


def positions(spark: SparkSession, root: str) -> DataFrame:
    """Long-only one-unit position after each bar of every signal span."""
    spans = bt.span_actions(merged_bars(spark, root), effective_signals(spark, root))
    return bt.positions(spans).select("strategy", "series_id", "date", "action", "position")


TRADE_REWARDS_SQL = f"select strategy, series_id, date, close, entry_price, reward from ({LEDGER_SQL}) l"


def trade_rewards(spark: SparkSession, root: str) -> DataFrame:
    """Entry price of the open position and the reward paid on each closing bar."""
    return ledger(spark, root).select("strategy", "series_id", "date", "close", "entry_price", "reward")


TOTAL_PROFIT_SQL = f"""
select strategy, series_id, sum(reward) as total_profit, count(*) filter (where closed) as trades,
       count(*) as bars
from ({LEDGER_SQL}) l group by strategy, series_id"""


def total_profit(spark: SparkSession, root: str) -> DataFrame:
    """Realised profit, closed trades and bars of each strategy on each ticker."""
    return bt.total_profit(ledger(spark, root))


PROFIT_REPORT_SQL = f"""
select strategy, series_id, date, cum_profit as profit_policy,
       close - first_value(close) over (partition by strategy, series_id order by date) as profit_baseline
from ({LEDGER_SQL}) l"""


def publish_profit_report(spark: SparkSession, root: str, target: str | None = None,
                          table_name: str | None = None) -> DataFrame:
    """Cumulative realised profit beside buy-and-hold, replacing the dashboard table.

    The report is written as a whole (overwrite) to ``target`` or to the
    catalog table ``table_name``, and returned as read back.
    """
    report = bt.profit_report(ledger(spark, root))
    if table_name:
        datasets.publish_table(report, "", table_name)
        return spark.table(table_name)
    target = target or scratch_path(spark, "profits")
    datasets.publish_table(report, target)
    return spark.read.parquet(target)


PROFIT_CURVE_SQL = f"""
with r as ({PROFIT_REPORT_SQL}),
d as (select strategy, date,
             profit_policy - coalesce(lag(profit_policy) over (partition by strategy, series_id order by date), 0) as dp,
             profit_baseline - coalesce(lag(profit_baseline) over (partition by strategy, series_id order by date), 0) as db
      from r),
g as (select strategy, date, sum(dp) as dp, sum(db) as db from d group by strategy, date)
select strategy, date,
       sum(dp) over (partition by strategy order by date rows between unbounded preceding and current row) as profit_policy,
       sum(db) over (partition by strategy order by date rows between unbounded preceding and current row) as profit_baseline
from g"""


def profit_curve(spark: SparkSession, root: str) -> DataFrame:
    """Daily portfolio curve per strategy: summed realised profit and baseline."""
    return bt.profit_curve(bt.profit_report(ledger(spark, root)))


STRATEGY_DRAWDOWN_SQL = f"""
with c as (select strategy, date, profit_policy,
                  max(profit_policy) over (partition by strategy order by date
                                           rows between unbounded preceding and current row) as peak
           from ({PROFIT_CURVE_SQL}) x),
d as (select *, peak - profit_policy as dd from c),
w as (select strategy, max(dd) as max_drawdown, arg_max(date, (dd, -(date - date '1970-01-01'))) as trough_date,
             arg_max(peak, (dd, -(date - date '1970-01-01'))) as trough_peak
      from d group by strategy)
select w.strategy, w.max_drawdown, min(d.date) as peak_date, w.trough_date
from w join d on d.strategy = w.strategy and d.date <= w.trough_date and d.profit_policy = w.trough_peak
group by w.strategy, w.max_drawdown, w.trough_date"""


def strategy_drawdown(spark: SparkSession, root: str) -> DataFrame:
    """Per strategy: the largest fall of its realised profit curve from a running peak,
    with the peak and trough dates."""
    return bt.strategy_drawdown(bt.profit_curve(bt.profit_report(ledger(spark, root))))


SIGNAL_TURNOVER_SQL = f"""
with l as ({LEDGER_SQL}),
o as (select *, last_value(case when position > prev_pos then k end ignore nulls)
                over (partition by strategy, series_id order by date
                      rows between unbounded preceding and current row) as opened_at
      from (select *, coalesce(lag(position) over (partition by strategy, series_id order by date), 0) as prev_pos
            from l) x)
select strategy, series_id, count(*) as bars, sum(position)::bigint as bars_long,
       count(*) filter (where position <> prev_pos) as position_changes,
       count(*) filter (where position < prev_pos) as round_trips,
       avg(case when position < prev_pos then (k - opened_at)::double end) as avg_holding_bars
from o group by strategy, series_id"""


def signal_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Per strategy and ticker: bars, bars long, position changes, round trips and
    the average holding period in bars."""
    return bt.signal_turnover(ledger(spark, root))


STATE_VECTORS_SQL = f"""
with m as (select *, row_number() over (partition by series_id order by date) - 1 as idx from ({MERGED_BARS_SQL}) x),
f as (select ticker as series_id, target_date, predicted_close from forecast_log where model_id = 'lstm64_e10'
      qualify row_number() over (partition by model_id, ticker, target_date
                                 order by made_at desc, forecast_id desc) = 1),
w as (select series_id, idx, date,
             list(close) over (partition by series_id order by idx rows between 60 preceding and 1 preceding) as x
      from m)
select w.series_id, w.idx, w.date,
       list_append(w.x, case when f.predicted_close is null or isnan(f.predicted_close) then 0.0
                             else f.predicted_close end) as state
from w left join f on f.series_id = w.series_id and f.target_date = w.date
where w.idx >= 60"""


def states(spark: SparkSession, root: str) -> DataFrame:
    forecasts = latest_ops.latest_forecasts(read_table(spark, root, "forecast_log"))
    return win_ops.state_vectors(merged_bars(spark, root), forecasts)


def state_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Policy state per ticker and day: previous 60 closes, then the day's forecast."""
    return states(spark, root)


LEDGER_TRANSITIONS_SQL = f"""
with l as ({LEDGER_SQL}), st as ({STATE_VECTORS_SQL}),
j as (select l.strategy, l.series_id, l.date, st.state, l.action, l.reward, l.done, l.k, l.nb,
             lead(st.state) over (partition by l.strategy, l.series_id order by l.date) as next_state
      from l left join st on st.series_id = l.series_id and st.date = l.date)
select strategy, series_id, date, state, action, reward, next_state, done
from j where k < nb and state is not null and next_state is not null"""


def ledger_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Learning transitions (state, action, reward, next state, end flag) from the ledger."""
    forecasts = latest_ops.latest_forecasts(read_table(spark, root, "forecast_log"))
    return bt.ledger_transitions(ledger(spark, root), merged_bars(spark, root), forecasts)


def strategy_luck_test(spark: SparkSession, root: str) -> DataFrame:
    """Each strategy's profit per ticker, and how often its actions, shifted in time, would have earned as much."""
    return luck.luck_test(ledger(spark, root))
