"""Jobs over the trade feed: streaming ingest and bars, delay and quality reports.

Each job takes ``(spark, root)`` and returns a DataFrame.  Streaming jobs run
with an ``availableNow`` trigger: they consume everything available (possibly
in several micro-batches), stop, and return the sink's table.  Their state,
checkpoints and tables live under fresh folders of the shared checkpoint
folder.  The ``*_SQL`` constants state the results in plain SQL (DuckDB
dialect) for the tests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tradewind.operators import trades as ops
from tradewind.plans.prices import MERGED_BARS_SQL, merged_bars
from tradewind.session import scratch_path
from tradewind.sources.tables import read_table
from tradewind.streaming import trades as stream


def message_table_glob(root: str, name: str = "trade_messages") -> str:
    """A path pattern matching exactly the message table's file or folder.

    File stream sources need a folder or a glob; a bracketed last character
    turns a single file path into a glob that matches only that file.
    """
    path = os.path.join(root, f"{name}.parquet")
    return path[:-1] + "[" + path[-1] + "]"


def messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trade_messages")


def trades(spark: SparkSession, root: str) -> DataFrame:
    """Each real trade once (batch form of the ingest)."""
    return ops.deduplicated_trades(messages(spark, root))


def run_ingest(spark: SparkSession, root: str, base: str | None = None) -> dict:
    """Run the ingest stream over the message table until it is drained."""
    base = base or scratch_path(spark, "trade_feed")
    paths = {"trades": os.path.join(base, "trades"), "quarantine": os.path.join(base, "quarantine"),
             "ingest_checkpoint": os.path.join(base, "checkpoints", "ingest")}
    src = stream.message_stream(spark, message_table_glob(root))
    q = stream.start_ingest(src, paths["trades"], paths["quarantine"], paths["ingest_checkpoint"])
    q.awaitTermination()
    return paths


PARSED_MESSAGES_SQL = """
with p as (select *, json_valid(payload) as ok from trade_messages),
f as (
  select record_id, kafka_partition, kafka_offset, msg_key, payload, ingest_ts, ok,
         case when ok then try_cast(json_extract(payload, '$.trade_id') as bigint) end as trade_id,
         case when ok then json_extract_string(payload, '$.sym') end as sym,
         case when ok then try_cast(json_extract_string(payload, '$.ts') as timestamp) end as trade_ts,
         case when ok then try_cast(json_extract_string(payload, '$.px') as double) end as price,
         case when ok then try_cast(json_extract(payload, '$.qty') as bigint) end as qty,
         case when ok then json_extract_string(payload, '$.venue') end as venue,
         case when ok then from_json(json_extract(payload, '$.cond'), '["VARCHAR"]') end as cond
  from p)
select *, ok and trade_id is not null and sym is not null and trade_ts is not null as parsable,
       case when not (ok and trade_id is not null and sym is not null and trade_ts is not null) then 'unparsable'
            when price is null or isnan(price) or price <= 0 or qty is null or qty <= 0 then 'rejected'
            else 'good' end as status
from f"""

TRADES_SQL = f"""
select trade_id, sym as symbol, trade_ts, price, qty, venue, coalesce(cond, []) as conditions,
       ingest_ts as first_ingest_ts, record_id
from ({PARSED_MESSAGES_SQL}) m where status = 'good'
qualify row_number() over (partition by trade_id order by record_id) = 1"""


def ingest_trade_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the feed into a trades table, each real trade once, bad messages quarantined."""
    paths = run_ingest(spark, root)
    return stream.read_trades(spark, paths["trades"])


DAILY_BARS_SQL = f"""
select symbol, trade_ts::date as trade_date,
       arg_min(price, (trade_ts, trade_id)) as open, max(price) as high, min(price) as low,
       arg_max(price, (trade_ts, trade_id)) as close, sum(price * qty) / sum(qty) as vwap,
       sum(qty)::bigint as volume, count(*) as trades
from ({TRADES_SQL}) t group by symbol, trade_ts::date"""


def stream_daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """Daily OHLC/VWAP bars per symbol, streamed from the ingested trades."""
    paths = run_ingest(spark, root)
    base = os.path.dirname(paths["trades"])
    bars_path = os.path.join(base, "daily_bars")
    q = stream.start_daily_bars(stream.trade_stream(spark, paths["trades"]), bars_path,
                                os.path.join(base, "checkpoints", "daily_bars"))
    q.awaitTermination()
    return stream.read_daily_bars(spark, bars_path)


MINUTE_BARS_SQL = f"""
select symbol, date_trunc('minute', trade_ts) as minute,
       arg_min(price, (trade_ts, trade_id)) as open, max(price) as high, min(price) as low,
       arg_max(price, (trade_ts, trade_id)) as close, sum(qty)::bigint as volume, count(*) as trades
from ({TRADES_SQL}) t
where epoch_us(first_ingest_ts) - epoch_us(trade_ts) <= 600000000
group by symbol, date_trunc('minute', trade_ts)"""


def stream_minute_bars(spark: SparkSession, root: str) -> DataFrame:
    """One-minute bars of on-time trades: those final in the stream's table, and those still open in its state."""
    base = scratch_path(spark, "minute_bars")
    bars_path, checkpoint = os.path.join(base, "bars"), os.path.join(base, "checkpoint")
    stream.start_minute_bars(stream.message_stream(spark, message_table_glob(root)), bars_path, checkpoint).awaitTermination()
    return stream.read_minute_bars(spark, bars_path, checkpoint)


LATE_TRADES_SQL = f"""
with t as (select symbol, trade_ts::date as trade_date,
                  (epoch_us(first_ingest_ts) - epoch_us(trade_ts)) / 1e6 as d from ({TRADES_SQL}) x)
select symbol, trade_date,
       count(*) filter (where d <= 10) as on_time,
       count(*) filter (where d > 10 and d <= 3600) as minutes_late,
       count(*) filter (where d > 3600 and d <= 86400) as hours_late,
       count(*) filter (where d > 86400) as days_late,
       max(d) as max_delay_s
from t group by symbol, trade_date"""


def late_trade_report(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and trade day: trades on time, minutes, hours and days late."""
    return ops.late_trade_report(trades(spark, root))


FEED_QUALITY_SQL = f"""
with m as ({PARSED_MESSAGES_SQL}),
firsts as (select trade_id, min(record_id) as first_id from m where parsable group by trade_id)
select ingest_ts::date as day, count(*) as messages,
       count(*) filter (where status = 'unparsable') as unparsable,
       count(*) filter (where status = 'rejected') as rejected,
       count(*) filter (where parsable and m.record_id > f.first_id) as redelivered,
       count(*) filter (where msg_key is null) as unkeyed,
       count(*) filter (where msg_key is not null and msg_key <> sym) as key_mismatch
from m left join firsts f on f.trade_id = m.trade_id
group by ingest_ts::date"""


def trade_feed_quality(spark: SparkSession, root: str) -> DataFrame:
    """Daily feed health: messages, unparsable, rejected, redelivered, unkeyed, mismatched keys."""
    return ops.feed_quality(messages(spark, root))


def approx_trade_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile trade price per symbol and day."""
    return ops.price_quantiles(trades(spark, root))


def rolling_price_bands(spark: SparkSession, root: str) -> DataFrame:
    """5th, 50th and 95th percentile price of each symbol's last 20 trading days, from stored daily summaries."""
    path = scratch_path(spark, "price_summaries")
    ops.daily_price_summaries(trades(spark, root)).write.parquet(path)
    return ops.rolling_price_bands(spark.read.parquet(path))


def approx_distinct_trades(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct trades and exact messages per venue and day."""
    return ops.approx_distinct_trades(messages(spark, root))


RECONCILE_SQL = f"""
with fb as ({DAILY_BARS_SQL}), m as ({MERGED_BARS_SQL}),
j as (select fb.symbol, fb.trade_date, fb.close as feed_close, m.close as file_close,
             case when m.close <> 0 then abs(fb.close - m.close) / m.close end as rel_diff
      from fb join m on m.series_id = fb.symbol and m.date = fb.trade_date)
select *, rel_diff is null or rel_diff > 0.02 as flagged from j"""


def reconcile_trade_vs_csv_close(spark: SparkSession, root: str) -> DataFrame:
    """Last feed price of each day against the historic daily close, flagging gaps over 2%."""
    return ops.reconcile_closes(ops.daily_bars(trades(spark, root)), merged_bars(spark, root))
