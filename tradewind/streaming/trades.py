"""Structured Streaming jobs over the trade feed.

Three streams, each restartable from its own checkpoint:

``ingest``       raw messages -> parsed trades (each real trade once) + quarantine
``daily bars``   trades table -> partial bars per batch, merged to OHLC/VWAP bars
                 per symbol and day when read, so late trades count too
``minute bars``  raw messages -> per symbol and minute OHLC bars of on-time
                 trades, deduplicated within the watermark, appended once final

The ingest writes through ``foreachBatch``.  Each batch is first reduced to
one row per trade id (smallest record id), then anti-joined with the stored
trades that it may repeat.  Redeliveries carry the same payload, so a repeated
trade has the time of the stored one: only the days and stretches of time that a
batch touches are looked up.  Stored files are sorted by trade time, and Parquet
skips the pages of other times, so a batch costs the same however much of a busy
day is stored.  Replaying a batch after a failure adds nothing twice, which makes
the sink exactly-once together with the checkpointed source offsets.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradewind.operators import trades as ops
from tradewind.sources.tables import TRADE_MESSAGES_SCHEMA

# Trades table layout: the trade columns, the second of the trade (Parquet skips pages by
# whole numbers, not by times without a zone) and the trade-day partition column.
STORED_TRADES_SCHEMA = T.StructType(list(ops.TRADES_SCHEMA.fields)
                                    + [T.StructField("trade_second", T.LongType()), T.StructField("trade_date", T.DateType())])

# A batch's trades are looked up by at most this many stretches of time.
MOST_STRETCHES = 64

# What tells messages apart: offsets and record ids repeat across partitions of a broker.
MESSAGE_KEY = ["kafka_partition", "kafka_offset", "record_id"]

QUARANTINE_COLUMNS = ["record_id", "kafka_partition", "kafka_offset", "msg_key", "payload",
                      "ingest_ts", "status", "reason"]


def message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw trade messages as a stream from Parquet files under ``path`` (folder or glob)."""
    reader = spark.readStream.schema(TRADE_MESSAGES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def kafka_message_stream(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Raw trade messages from a Kafka topic, in the message-table layout.

    Needs the Spark Kafka connector on the classpath.  ``record_id`` is not a
    broker field; the offset within the partition stands in for arrival order.
    """
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic)
           .option("startingOffsets", "earliest")
           .load())
    return raw.select(
        F.col("offset").alias("record_id"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
        F.col("timestamp").cast(T.TimestampNTZType()).alias("ingest_ts"))


def _read_or_none(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _partitions_of(stored: DataFrame, column: str, batch: DataFrame) -> DataFrame:
    """The stored rows in the partitions (days) that a batch touches.

    The batch's days are collected (a calendar-bounded list) and applied as a
    filter on the partition column, so only those folders are listed and read.
    """
    days = [r[0] for r in batch.select(column).distinct().collect()]
    return stored.where(F.col(column).isin(days))


def joined_stretches(stretches: list[tuple[int, int]], most: int) -> list[tuple[int, int]]:
    """Sorted, disjoint stretches joined over their smallest gaps until at most ``most`` are left."""
    by_gap = sorted(range(1, len(stretches)), key=lambda i: stretches[i - 1][1] - stretches[i][0])
    cuts = [0, *sorted(by_gap[:most - 1]), len(stretches)]
    return [(stretches[a][0], stretches[b - 1][1]) for a, b in zip(cuts, cuts[1:]) if a < b]


def possible_repeats(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """The stored trades of those days and stretches of time in which the batch has trades.

    Each quarter of an hour with trades gives a stretch from its first to its last one.
    """
    second = F.col("trade_second")
    quarters = (batch.groupBy("trade_date", F.floor(second / 900).alias("quarter"))
                .agg(F.min(second).alias("low"), F.max(second).alias("high")).orderBy("low").collect())
    within = second.isNull()  # of trades stored without it
    for low, high in joined_stretches([(r["low"], r["high"]) for r in quarters], MOST_STRETCHES):
        within |= second.between(low, high)
    return stored.where(F.col("trade_date").isin(list({r["trade_date"] for r in quarters})) & within)


class TradeIngestWriter:
    """``foreachBatch`` sink: append new trades and quarantined messages idempotently."""

    def __init__(self, trades_path: str, quarantine_path: str):
        self.trades_path = trades_path
        self.quarantine_path = quarantine_path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Parse each message once; both writes read the cached parse.  Only the quarantine
        # needs the text of a message, so that of good ones is not kept.
        text = F.when(F.col("status") != "good", F.col("payload"))
        parsed = ops.parse_messages(batch).withColumn("payload", text).drop("note", "parsable").persist()
        try:
            self._write_quarantine(spark, parsed)
            self._write_trades(spark, parsed)
        finally:
            parsed.unpersist()

    def _write_trades(self, spark: SparkSession, parsed: DataFrame) -> None:
        good = ops.trade_rows(parsed.where(F.col("status") == "good"))
        first = ops.first_deliveries(good).select(
            "*", F.floor(ops.seconds_since_epoch("trade_ts")).cast("long").alias("trade_second"),
            F.to_date("trade_ts").alias("trade_date")).persist()
        try:
            self._append_new(spark, first)
        finally:
            first.unpersist()

    def _append_new(self, spark: SparkSession, fresh: DataFrame) -> None:
        stored = _read_or_none(spark, self.trades_path, STORED_TRADES_SCHEMA)
        if stored is not None:
            seen = possible_repeats(stored, fresh).select("trade_date", "trade_id")
            fresh = fresh.join(seen, ["trade_date", "trade_id"], "left_anti")
        # No repartition by day: rows stay spread by trade id, so one busy day
        # is written by many tasks.
        (fresh.select(*STORED_TRADES_SCHEMA.fieldNames()).sortWithinPartitions("trade_date", "trade_second")
         .write.mode("append").partitionBy("trade_date").parquet(self.trades_path))

    def _write_quarantine(self, spark: SparkSession, parsed: DataFrame) -> None:
        bad = ops.quarantine_rows(parsed).withColumn("ingest_date", F.to_date("ingest_ts"))
        schema = T.StructType(list(bad.schema.fields))
        stored = _read_or_none(spark, self.quarantine_path, schema)
        if stored is not None:
            seen = _partitions_of(stored, "ingest_date", bad).select("ingest_date", *MESSAGE_KEY)
            bad = bad.join(seen, ["ingest_date", *MESSAGE_KEY], "left_anti")
        bad.write.mode("append").partitionBy("ingest_date").parquet(self.quarantine_path)


def start_ingest(messages: DataFrame, trades_path: str, quarantine_path: str, checkpoint: str,
                 available_now: bool = True, processing_time: str | None = None):
    """Start the ingest stream; returns the ``StreamingQuery``."""
    writer = (messages.writeStream
              .foreachBatch(TradeIngestWriter(trades_path, quarantine_path))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_trades(spark: SparkSession, trades_path: str) -> DataFrame:
    """The stored trades, one row per trade id."""
    return spark.read.schema(STORED_TRADES_SCHEMA).parquet(trades_path).select(*ops.TRADE_COLUMNS)


def trade_stream(spark: SparkSession, trades_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The trades table as a stream (new files as the ingest appends them)."""
    reader = spark.readStream.schema(STORED_TRADES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(trades_path)


# --- daily bars: partial bars per batch, merged when read ----------------------

# What a partial bar holds; bars of the same symbol and day merge field by field.
PARTIAL_BARS_SCHEMA = ("symbol string, trade_date date, first struct<trade_ts: timestamp_ntz, trade_id: bigint, price: double>, "
                       "high double, low double, last struct<trade_ts: timestamp_ntz, trade_id: bigint, price: double>, "
                       "value double, volume bigint, trades bigint, level int, number bigint")
#: Batches whose partial bars are merged into one part.
MERGED_BATCHES = 64


def _merged_parts(parts: DataFrame) -> DataFrame:
    return parts.groupBy("symbol", "trade_date").agg(
        F.min("first").alias("first"), F.max("high").alias("high"), F.min("low").alias("low"), F.max("last").alias("last"),
        F.sum("value").alias("value"), F.sum("volume").alias("volume"), F.sum("trades").alias("trades"))


class DailyBarWriter:
    """``foreachBatch`` sink: one partial bar per symbol and day of the trades in a batch.

    No stored trade is read, so a batch costs what it brings.  The part is named
    by the batch, so a replay replaces it.  When ``MERGED_BATCHES`` batches are
    done, their parts are merged into one of the next level.
    """

    def __init__(self, bars_path: str):
        self.bars_path = bars_path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        at = F.struct("trade_ts", "trade_id", "price")
        self._write(_merged_parts(batch.select(
            "symbol", "trade_date", at.alias("first"), F.col("price").alias("high"), F.col("price").alias("low"), at.alias("last"),
            (F.col("price") * F.col("qty")).alias("value"), F.col("qty").alias("volume"), F.lit(1).alias("trades"))), 0, batch_id)
        # The batches before this one are committed: their parts no longer change.
        done, level = batch_id, 0
        while done and done % MERGED_BATCHES == 0:
            done //= MERGED_BATCHES
            parts = _partial_bars(spark, self.bars_path).where(
                (F.col("level") == level) & F.col("number").between((done - 1) * MERGED_BATCHES, done * MERGED_BATCHES - 1))
            level += 1
            self._write(_merged_parts(parts), level, done - 1)

    def _write(self, parts: DataFrame, level: int, number: int) -> None:
        parts.write.mode("overwrite").parquet(os.path.join(self.bars_path, f"level={level}", f"number={number}"))


def _partial_bars(spark: SparkSession, bars_path: str) -> DataFrame:
    return spark.read.schema(PARTIAL_BARS_SCHEMA).parquet(bars_path)


def start_daily_bars(trades: DataFrame, bars_path: str, checkpoint: str, available_now: bool = True):
    """Keep daily bars up to date with ``trades``, the stream of the trades table."""
    writer = (trades.select("symbol", "trade_date", "trade_ts", "trade_id", "price", "qty").writeStream
              .foreachBatch(DailyBarWriter(bars_path)).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_daily_bars(spark: SparkSession, bars_path: str) -> DataFrame:
    """Current daily bars, one per symbol and day: each trade counts through the highest part that holds it."""
    parts = _partial_bars(spark, bars_path)
    numbers = {(r["level"], r["number"]) for r in parts.select("level", "number").distinct().collect()}
    merged = {(level - 1, number * MERGED_BATCHES + i) for level, number in numbers if level for i in range(MERGED_BATCHES)}
    newest = [F.struct(F.lit(level).alias("level"), F.lit(number).cast("long").alias("number")) for level, number in numbers - merged]
    current = _merged_parts(parts.where(F.struct("level", "number").isin(newest)))
    return current.select("symbol", "trade_date", F.col("first.price").alias("open"), "high", "low", F.col("last.price").alias("close"),
                          (F.col("value") / F.col("volume")).alias("vwap"), "volume", "trades")


# --- minute bars: appended once when final --------------------------------------

MINUTE_BAR_LATENESS = dt.timedelta(minutes=10)
MINUTE_BARS_SCHEMA = ("symbol string, minute timestamp_ntz, open double, high double, low double, close double, "
                      "volume bigint, trades bigint")


def minute_bar_stream(messages: DataFrame) -> DataFrame:
    """Minute bars of on-time trades from the raw message stream, final under a watermark.

    Each message is judged by its own delay: a message delivered more than
    ten minutes after its trade is late.  A trade whose first delivery is on
    time therefore passes, and any redelivery of it is either late (dropped)
    or within the watermark (deduplicated on the trade id); a trade whose
    first delivery was late never passes.  With messages in delivery order,
    the watermark (largest trade time seen minus ten minutes) never passes an
    on-time trade's time, so no on-time trade is dropped and each bar is
    emitted once, when its minute can no longer change.
    """
    trades = ops.trade_rows(ops.parse_messages(messages)).where(F.col("status") == "good")
    on_time = ops.on_time_for_minute_bars(trades).select("trade_id", "symbol", "trade_ts", "price", "qty")
    # Watermarks need a zoned timestamp; with the session zone at UTC the
    # wall-clock values are unchanged.
    unique = (on_time.withColumn("_event", F.col("trade_ts").cast("timestamp"))
              .withWatermark("_event", f"{int(MINUTE_BAR_LATENESS.total_seconds())} seconds")
              .dropDuplicatesWithinWatermark(["trade_id"]))
    agg = unique.groupBy("symbol", F.window("_event", "1 minute").alias("w")).agg(
        F.min(F.struct("trade_ts", "trade_id", "price")).alias("first"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max(F.struct("trade_ts", "trade_id", "price")).alias("last"), F.sum("qty").alias("volume"), F.count("trade_id").alias("trades"))
    return agg.select(*_minute_bar_columns("w", ""))


# What the stream keeps of a minute that is not final yet, in the order of its aggregates.
_OPEN_BAR = ("struct<first: struct<trade_ts: timestamp_ntz, trade_id: bigint, price: double>, high: double, low: double, "
             "last: struct<trade_ts: timestamp_ntz, trade_id: bigint, price: double>, volume: bigint, trades: bigint>")


def _minute_bar_columns(window: str, bar: str) -> list[Column]:
    values = [F.col(f"{bar}{name}").alias(alias) for name, alias in (
        ("first.price", "open"), ("high", "high"), ("low", "low"), ("last.price", "close"), ("volume", "volume"), ("trades", "trades"))]
    return [F.col("symbol"), F.col(f"{window}.start").cast(T.TimestampNTZType()).alias("minute"), *values]


def start_minute_bars(messages: DataFrame, bars_path: str, checkpoint: str, available_now: bool = True):
    """Start the minute-bar stream into an append-only Parquet table (exactly-once file sink)."""
    writer = (minute_bar_stream(messages).writeStream.outputMode("append").format("parquet")
              .option("path", bars_path).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def open_minute_bars(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The bars that a stopped stream still holds open, from the state in its checkpoint."""
    operators = spark.read.format("state-metadata").load(checkpoint).where("operatorName = 'stateStoreSave'")
    state = spark.read.format("statestore").option("operatorId", operators.first()["operatorId"]).load(checkpoint)
    return (state.select("key.symbol", F.col("key.window").alias("w"), F.col("value").cast(_OPEN_BAR).alias("bar"))
            .select(*_minute_bar_columns("w", "bar.")))


def read_minute_bars(spark: SparkSession, bars_path: str, checkpoint: str | None = None) -> DataFrame:
    """The stored minute bars, all final; with the stream's ``checkpoint``, its open bars too.

    An open bar is only read, never stored: a later run goes on with it and
    appends it once, when it is final.
    """
    final = spark.read.schema(MINUTE_BARS_SCHEMA).parquet(bars_path)
    return final if checkpoint is None else final.unionByName(open_minute_bars(spark, checkpoint))
