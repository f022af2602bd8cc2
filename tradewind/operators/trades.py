"""Trade-feed operators: payload parsing, validation, deduplication, bars and reports.

A trade message carries a JSON payload.  Parsing uses an explicit schema
(``from_json``), validity uses Spark's strict JSON parser (``try_parse_json``),
and everything stays in built-in expressions.  Grouped outputs (bars,
quantiles, delay counts) are hash aggregations that combine partially on the
map side, so a symbol carrying a large share of the feed does not overload a
single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradewind.functions.parsing import is_number

# Payload fields as delivered.  ``px`` is read as text so that numbers, null
# and the string "NaN" all parse; it is converted to double afterwards.
PAYLOAD_SCHEMA = T.StructType([
    T.StructField("trade_id", T.LongType()),
    T.StructField("sym", T.StringType()),
    T.StructField("ts", T.StringType()),
    T.StructField("px", T.StringType()),
    T.StructField("qty", T.LongType()),
    T.StructField("venue", T.StringType()),
    T.StructField("cond", T.ArrayType(T.StringType())),
    T.StructField("note", T.StringType()),
])

TRADE_COLUMNS = ["trade_id", "symbol", "trade_ts", "price", "qty", "venue", "conditions",
                 "first_ingest_ts", "record_id"]

TRADES_SCHEMA = T.StructType([
    T.StructField("trade_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("trade_ts", T.TimestampNTZType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("qty", T.LongType()),
    T.StructField("venue", T.StringType()),
    T.StructField("conditions", T.ArrayType(T.StringType())),
    T.StructField("first_ingest_ts", T.TimestampNTZType()),
    T.StructField("record_id", T.LongType()),
])

# Feed-delay buckets, in seconds: on time, minutes late, hours late, days late.
ON_TIME_S = 10.0
HOUR_S = 3600.0
DAY_S = 86400.0

# Trades whose first delivery lags the trade time by more than this are
# left out of minute bars.
MINUTE_BAR_LATENESS_S = 600.0


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each message and classify it.

    Adds ``trade_id``, ``sym``, ``trade_ts``, ``price``, ``qty``, ``venue``,
    ``cond``, ``note``, ``parsable`` (valid JSON with trade_id, sym and a
    timestamp) and ``status``: ``unparsable``, ``rejected`` (parsable but with
    a missing, NaN, non-numeric or non-positive price, or a missing or
    non-positive quantity) or ``good``; ``reason`` names the first failure.
    """
    valid_json = F.try_parse_json("payload").isNotNull()
    p = F.from_json("payload", PAYLOAD_SCHEMA)
    staged = messages.select(
        "*", valid_json.alias("_valid"), p.alias("_p"))
    trade_ts = F.col("_p.ts").try_cast(T.TimestampNTZType())
    price = F.col("_p.px").try_cast("double")
    fields = staged.select(
        *messages.columns, "_valid",
        F.col("_p.trade_id").alias("trade_id"), F.col("_p.sym").alias("sym"),
        trade_ts.alias("trade_ts"), price.alias("price"), F.col("_p.qty").alias("qty"),
        F.col("_p.venue").alias("venue"), F.col("_p.cond").alias("cond"),
        F.col("_p.note").alias("note"))
    reason = (F.when(~F.col("_valid"), F.lit("invalid_json"))
              .when(F.col("trade_id").isNull(), F.lit("missing_trade_id"))
              .when(F.col("sym").isNull(), F.lit("missing_sym"))
              .when(F.col("trade_ts").isNull(), F.lit("missing_ts"))
              .when(~is_number("price"), F.lit("bad_price"))
              .when(F.col("price") <= 0, F.lit("bad_price"))
              .when(F.col("qty").isNull() | (F.col("qty") <= 0), F.lit("bad_qty")))
    parsable = F.col("_valid") & F.col("trade_id").isNotNull() & F.col("sym").isNotNull() \
        & F.col("trade_ts").isNotNull()
    status = (F.when(~parsable, F.lit("unparsable"))
              .when(F.col("reason").isNotNull(), F.lit("rejected"))
              .otherwise(F.lit("good")))
    classified = (fields.withColumn("reason", reason)
                  .withColumn("parsable", parsable)
                  .withColumn("status", status)
                  .drop("_valid"))
    # Emit the parsed row through a one-element generator: later filters on
    # parsed fields stay above it instead of being pushed below the parse,
    # which would evaluate the JSON parsers again inside the filter.
    cols = classified.columns
    return classified.select(F.inline(F.array(F.struct(*cols))))


def trade_rows(good: DataFrame) -> DataFrame:
    """Parsed messages in the trade-table layout (one row per delivery).

    The message ``status`` is kept when present, so callers can choose the
    good deliveries inside a later aggregation.
    """
    extra = [c for c in ("status",) if c in good.columns]
    return good.select(*extra,
        "trade_id", F.col("sym").alias("symbol"), "trade_ts", "price", "qty", "venue",
        F.coalesce(F.col("cond"), F.array().cast("array<string>")).alias("conditions"),
        F.col("ingest_ts").alias("first_ingest_ts"), "record_id")


def first_deliveries(trades: DataFrame, keep=None) -> DataFrame:
    """One row per ``trade_id``: the delivery with the smallest ``record_id``.

    A grouped ``min(struct(record_id, ...))``: partial aggregation, so copies
    collapse before the shuffle.  ``keep`` (a boolean column) selects the
    rows that compete inside the aggregate instead of in a filter before it:
    a filter on parsed fields would be pushed below the parse and evaluate
    the JSON parser twice per message.
    """
    payload = [c for c in TRADE_COLUMNS if c not in ("trade_id", "record_id")]
    row = F.struct("record_id", *payload)
    best = F.min(row if keep is None else F.when(keep, row)).alias("_b")
    out = trades.groupBy("trade_id").agg(best).where(F.col("_b").isNotNull())
    return out.select("trade_id", *[F.col(f"_b.{c}").alias(c) for c in payload],
                      F.col("_b.record_id").alias("record_id")).select(*TRADE_COLUMNS)


def deduplicated_trades(messages: DataFrame) -> DataFrame:
    """Every real trade once, from a batch of raw messages."""
    rows = trade_rows(parse_messages(messages))
    return first_deliveries(rows, F.col("status") == "good")


def quarantine_rows(parsed: DataFrame) -> DataFrame:
    """Bad messages with their reason, for the quarantine table."""
    return (parsed.where(F.col("status") != "good")
            .select("record_id", "kafka_partition", "kafka_offset", "msg_key", "payload",
                    "ingest_ts", "status", "reason"))


def seconds_since_epoch(c: str) -> Column:
    """Seconds of a wall-clock timestamp since 1970-01-01 00:00, as a decimal.

    Built from the day number and the time of day, so it never passes through
    the session time zone (no daylight-saving shifts).
    """
    col = F.col(c)
    day = F.unix_date(F.to_date(col)).cast("decimal(20,6)") * F.lit(86400)
    clock = (F.hour(col) * 3600 + F.minute(col) * 60).cast("decimal(20,6)") + F.date_part(F.lit("SECOND"), col)
    return day + clock


def delay_seconds(later: str, earlier: str) -> Column:
    """Fractional seconds from ``earlier`` to ``later`` (exact to the microsecond)."""
    return (seconds_since_epoch(later) - seconds_since_epoch(earlier)).cast("double")


def daily_bars(trades: DataFrame) -> DataFrame:
    """Open, high, low, close, VWAP, volume and trade count per symbol and day.

    Open is the earliest trade (ties: smallest id), close the latest (ties:
    largest id).
    """
    order = F.struct("trade_ts", "trade_id")
    return (trades.withColumn("trade_date", F.to_date("trade_ts"))
            .groupBy("symbol", "trade_date").agg(
                F.min_by("price", order).alias("open"),
                F.max("price").alias("high"),
                F.min("price").alias("low"),
                F.max_by("price", order).alias("close"),
                (F.sum(F.col("price") * F.col("qty")) / F.sum("qty")).alias("vwap"),
                F.sum("qty").cast("long").alias("volume"),
                F.count(F.lit(1)).alias("trades")))


def on_time_for_minute_bars(trades: DataFrame, lateness_s: float = MINUTE_BAR_LATENESS_S) -> DataFrame:
    """Trades whose first delivery came at most ``lateness_s`` after the trade."""
    return trades.where(delay_seconds("first_ingest_ts", "trade_ts") <= lateness_s)


def minute_bars(trades: DataFrame) -> DataFrame:
    """Open, high, low, close, volume and trade count per symbol and minute."""
    order = F.struct("trade_ts", "trade_id")
    return (trades.withColumn("minute", F.date_trunc("minute", "trade_ts").cast(T.TimestampNTZType()))
            .groupBy("symbol", "minute").agg(
                F.min_by("price", order).alias("open"),
                F.max("price").alias("high"),
                F.min("price").alias("low"),
                F.max_by("price", order).alias("close"),
                F.sum("qty").cast("long").alias("volume"),
                F.count(F.lit(1)).alias("trades")))


def late_trade_report(trades: DataFrame) -> DataFrame:
    """Per symbol and trade day: trades on time, minutes, hours and days late."""
    d = delay_seconds("first_ingest_ts", "trade_ts")
    staged = trades.select("symbol", F.to_date("trade_ts").alias("trade_date"), d.alias("_d"))
    c = F.col("_d")
    return staged.groupBy("symbol", "trade_date").agg(
        F.count(F.when(c <= ON_TIME_S, 1)).alias("on_time"),
        F.count(F.when((c > ON_TIME_S) & (c <= HOUR_S), 1)).alias("minutes_late"),
        F.count(F.when((c > HOUR_S) & (c <= DAY_S), 1)).alias("hours_late"),
        F.count(F.when(c > DAY_S, 1)).alias("days_late"),
        F.max(c).alias("max_delay_s"))


def feed_quality(messages: DataFrame) -> DataFrame:
    """Daily feed health: messages, unparsable, rejected, redelivered, unkeyed, key mismatch.

    A parsable message is redelivered when a parsable message with the same
    trade id and a smaller record id exists.  The first record id per trade
    comes from one window over the trade id, so the feed is read and parsed
    once; unparsable messages are keyed by their own record id, so they never
    gather in one task.
    """
    parsed = parse_messages(messages)
    ok = F.col("parsable")
    key = F.when(ok, F.col("trade_id")).otherwise(F.col("record_id"))
    first = F.min(F.col("record_id")).over(Window.partitionBy(ok, key))
    staged = parsed.withColumn("_first", first)
    redelivered = ok & (F.col("record_id") > F.col("_first"))
    return (staged.withColumn("day", F.to_date("ingest_ts")).groupBy("day").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("status") == "unparsable", 1)).alias("unparsable"),
        F.count(F.when(F.col("status") == "rejected", 1)).alias("rejected"),
        F.count(F.when(redelivered, 1)).alias("redelivered"),
        F.count(F.when(F.col("msg_key").isNull(), 1)).alias("unkeyed"),
        F.count(F.when(F.col("msg_key").isNotNull() & (F.col("msg_key") != F.col("sym")), 1))
        .alias("key_mismatch")))


def price_quantiles(trades: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile price per symbol and day.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    ``n / accuracy``) and merges sketches across tasks; ``n`` is exact.
    """
    q = F.percentile_approx("price", [0.05, 0.5, 0.95], accuracy)
    agg = (trades.withColumn("trade_date", F.to_date("trade_ts"))
           .groupBy("symbol", "trade_date").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")))
    return agg.select("symbol", "trade_date", "n", F.col("_q")[0].alias("p05"),
                      F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95"))


# Size of a stored price summary: its quantiles are off by less than 1 % of the rows, those of few rows are exact.
SUMMARY_SIZE = 1000
BAND_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def daily_price_summaries(trades: DataFrame) -> DataFrame:
    """Per symbol and day, the number of trades and a mergeable sketch of their prices."""
    return (trades.groupBy("symbol", F.to_date("trade_ts").alias("trade_date"))
            .agg(F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("price", SUMMARY_SIZE).alias("prices")))


def merged_price_summaries(summaries: DataFrame, *keys: str) -> DataFrame:
    """Price quantiles of all summaries with equal ``keys``, with their first date and number of trades.

    Filter the summaries by date first to ask about any range of days.
    """
    merged = summaries.groupBy(*keys).agg(F.min("trade_date").alias("first_date"), F.sum("n").alias("n"),
                                          F.kll_merge_agg_double("prices", SUMMARY_SIZE).alias("prices"))
    return merged.select(*keys, "first_date", "n", *[F.kll_sketch_get_quantile_double("prices", F.lit(q)).alias(name)
                                                     for name, q in BAND_QUANTILES.items()])


def rolling_price_bands(summaries: DataFrame, days: int = 20) -> DataFrame:
    """Price quantiles of each symbol's last ``days`` trading days, for every day with trades.

    Each summary is handed to the days whose window it lies in; trades are not read.
    """
    ahead = Window.partitionBy("symbol").orderBy("trade_date").rowsBetween(0, days - 1)
    given = summaries.withColumn("days", F.collect_list("trade_date").over(ahead)).withColumn("day", F.explode("days"))
    return merged_price_summaries(given, "symbol", "day").withColumnRenamed("day", "trade_date")


def approx_distinct_trades(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct trade ids and exact message count per venue and day.

    Counts every parsable message (bad prices or quantities included) with a
    HyperLogLog++ sketch, so no shuffle by trade id is needed.
    """
    parsed = parse_messages(messages)
    ok = F.col("parsable")
    # Conditions stay inside the aggregation: a filter on parsed fields would
    # be pushed below the parse and evaluate the JSON parser twice.
    grouped = parsed.groupBy(F.when(ok, F.col("venue")).alias("venue"),
                             F.when(ok, F.to_date("trade_ts")).alias("trade_date"),
                             ok.alias("_ok"))
    out = grouped.agg(F.approx_count_distinct("trade_id", rsd).cast("double").alias("approx_trades"),
                      F.count(F.lit(1)).alias("messages"))
    return out.where(F.col("_ok")).drop("_ok")


def reconcile_closes(feed_bars: DataFrame, file_bars: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """Last feed price of each day against the historic file's close.

    Only (symbol, day) pairs present in both are compared.  A pair is flagged
    when the relative difference exceeds ``tolerance`` or cannot be computed
    (file close 0).
    """
    fb = feed_bars.select("symbol", "trade_date", F.col("close").alias("feed_close"))
    hb = file_bars.select(F.col("series_id").alias("symbol"), F.col("date").alias("trade_date"),
                          F.col("close").alias("file_close"))
    rel = F.when(F.col("file_close") != 0,
                 F.abs(F.col("feed_close") - F.col("file_close")) / F.col("file_close"))
    joined = fb.join(hb, ["symbol", "trade_date"], "inner").withColumn("rel_diff", rel)
    return joined.select("symbol", "trade_date", "feed_close", "file_close", "rel_diff",
                         (F.col("rel_diff").isNull() | (F.col("rel_diff") > tolerance)).alias("flagged"))
