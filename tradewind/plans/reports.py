"""Reports on the daily closes: spikes, gaps, revisions, feed extensions, markets and feature vectors.

Each job takes ``(spark, root)`` and returns a DataFrame.  The ``*_SQL``
constants state the same results in plain SQL (DuckDB dialect) for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradewind.operators import patterns
from tradewind.operators import reports as ops
from tradewind.operators import trades as trade_ops
from tradewind.plans.feed import DAILY_BARS_SQL, trades
from tradewind.plans.prices import (CLEAN_BARS_SQL, MERGED_BARS_SQL, PARSED_CLOSE_SQL, PARSED_DATE_SQL, clean_bars,
                                    market_rows, merged_bars)
from tradewind.plans.trading import PROFIT_REPORT_SQL, TOTAL_PROFIT_SQL, ledger
from tradewind.sources.tables import read_table

PRICE_SPIKES_SQL = f"""
with m as (select series_id, date, close, row_number() over (partition by series_id order by date) as k
           from ({MERGED_BARS_SQL}) b),
t as (select a.series_id, a.date, a.close, median(b.close) as typical
      from m a join m b on b.series_id = a.series_id and b.k between a.k - 5 and a.k + 5 and b.k <> a.k
      group by a.series_id, a.date, a.close)
select series_id, date, close, typical from t where close > 10 * typical or close < typical / 10"""


def price_spike_report(spark: SparkSession, root: str) -> DataFrame:
    """Closes over ten times, or under a tenth of, the median of their ten neighbouring bars."""
    return ops.price_spikes(merged_bars(spark, root))


CLOSE_REVISIONS_SQL = f"""
with known as (select series_id, date, loaded_at, close from ({CLEAN_BARS_SQL}) c
               qualify row_number() over (partition by series_id, date, loaded_at
                                          order by source_file desc, line_no desc) = 1),
changed as (select * from known
            qualify lag(close) over (partition by series_id, date order by loaded_at) is distinct from close)
select series_id, date, close, loaded_at as valid_from,
       lead(loaded_at) over (partition by series_id, date order by loaded_at) as valid_to
from changed"""


def close_revision_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each daily close with the time from and until which it was the known one."""
    return ops.close_revisions(clean_bars(spark, root))


EXTENDED_CLOSES_SQL = f"""
select coalesce(m.series_id, f.symbol) as series_id, coalesce(m.date, f.trade_date) as date,
       case when m.series_id is not null then m.close else f.close end as close,
       case when m.series_id is not null then 'file' else 'feed' end as source
from ({MERGED_BARS_SQL}) m full join ({DAILY_BARS_SQL}) f on m.series_id = f.symbol and m.date = f.trade_date"""


def extend_daily_closes(spark: SparkSession, root: str) -> DataFrame:
    """One close per series and day: the files' where they have one, else the trade feed's last price."""
    return ops.extended_closes(merged_bars(spark, root), trade_ops.daily_bars(trades(spark, root)))


PROFIT_BY_MARKET_SQL = f"""
with listed as (select * from instruments
                qualify row_number() over (partition by ticker order by updated_at desc, instrument_id desc) = 1),
held as (select strategy, series_id, arg_max(profit_baseline, date) as held
         from ({PROFIT_REPORT_SQL}) r group by strategy, series_id)
select strategy, currency, exchange, asset_class, count(*) as series, sum(trades)::bigint as trades,
       sum(total_profit) as profit_policy, sum(held) as profit_baseline
from ({TOTAL_PROFIT_SQL}) p join held using (strategy, series_id) left join listed on ticker = series_id
group by strategy, currency, exchange, asset_class"""


def profit_by_market(spark: SparkSession, root: str) -> DataFrame:
    """Realised and buy-and-hold profit of each strategy by currency, exchange and asset class."""
    return ops.profit_by_market(ledger(spark, root), read_table(spark, root, "instruments"))


SERIES_GAPS_SQL = f"""
with m as (select series_id, date from ({MERGED_BARS_SQL}) b),
span as (select instrument_id, ticker, listed_on::date as a,
                coalesce(delisted_on::date - 1, (select max(date) from m)) as z from instruments),
days as (select instrument_id, ticker, unnest(generate_series(a, z, interval 1 day))::date as day from span where a <= z),
d as (select days.*, m.date is not null as has_bar from days left join m on m.series_id = ticker and m.date = day
      where isodow(day) <= 5),
r as (select *, min(day) filter (where has_bar) over (partition by instrument_id) as first_bar,
             max(day) filter (where has_bar) over (partition by instrument_id) as last_bar,
             count(*) filter (where has_bar) over (partition by instrument_id order by day) as run from d),
h as (select instrument_id, run, count(*) as n from r
      where not has_bar and day > first_bar and day < last_bar group by instrument_id, run)
select s.instrument_id, s.ticker,
       (select count(*) from d where d.instrument_id = s.instrument_id) as trading_days,
       (select count(*) from d where d.instrument_id = s.instrument_id and not has_bar) as missing,
       coalesce((select sum(n) from h where h.instrument_id = s.instrument_id), 0)::bigint as holes,
       coalesce((select max(n) from h where h.instrument_id = s.instrument_id), 0)::bigint as longest_hole
from span s"""


def series_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Trading days of each listed instrument that have no daily close, and the longest hole."""
    return ops.series_gaps(read_table(spark, root, "instruments"), merged_bars(spark, root))


_TYPED_FEATURES = ", ".join(f"({PARSED_CLOSE_SQL.replace('close', c)}) as {c}" for c in ops.FEATURES)
_SCALED_FEATURES = ", ".join(
    f"case when max({c}) over s = min({c}) over s then 0.5 "
    f"else ({c} - min({c}) over s) / (max({c}) over s - min({c}) over s) end" for c in ops.FEATURES)

FEATURE_VECTORS_SQL = f"""
with t as (select ticker as series_id, {PARSED_DATE_SQL} as date, {_TYPED_FEATURES}, loaded_at, source_file, line_no
           from market_csv),
k as (select * from t where series_id is not null and date is not null
      and {" and ".join(f"coalesce(isfinite({c}), false)" for c in ops.FEATURES)}),
v as (select series_id, date, [{", ".join(ops.FEATURES)}] as features, [{_SCALED_FEATURES}] as scaled,
             row_number() over (partition by series_id order by date, loaded_at, source_file, line_no) - 1 as idx
      from k window s as (partition by series_id))
select series_id, idx, date, features, scaled, scaled[4] as scaled_close from v"""


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """Open, high, low, close and volume of each daily row as one vector, raw and scaled per series."""
    return ops.feature_vectors(market_rows(spark, root))


def similar_price_patterns(spark: SparkSession, root: str) -> DataFrame:
    """For each series, the past patterns most like its latest 60 closes, and how the price moved next."""
    return patterns.similar_patterns(merged_bars(spark, root))
