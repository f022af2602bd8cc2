"""Streams give the same result in any batching and across restarts; merges are idempotent."""

from __future__ import annotations

import datetime as dt
import json
import os
import pathlib
import tempfile

from pyspark.sql import functions as F

from tests.conftest import normalized_rows, spark_rows
from tradewind.operators import latest, prices, trades
from tradewind.operators.merge import merge_into_table
from tradewind.sources.tables import TRADE_MESSAGES_SCHEMA, read_table
from tradewind.streaming import trades as stream


def _split_messages(spark, root, parts: int) -> str:
    """Write the message table as ``parts`` files in record-id order (one per arrival slice)."""
    folder = tempfile.mkdtemp(prefix="msgs-")
    msgs = read_table(spark, root, "trade_messages")
    bounds = msgs.agg(F.min("record_id"), F.max("record_id")).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    for k in range(parts):
        chunk = msgs.where((F.col("record_id") >= lo + k * step) & (F.col("record_id") < lo + (k + 1) * step))
        chunk.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{k}"))
        # Stamp the files so they are listed in arrival order.
        for name in os.listdir(os.path.join(folder, f"part{k}")):
            os.utime(os.path.join(folder, f"part{k}", name), (1_000_000 + k, 1_000_000 + k))
    return folder


def test_ingest_is_exactly_once_across_batches_and_restarts(spark, root):
    src_folder = _split_messages(spark, root, 4)
    base = tempfile.mkdtemp(prefix="feed-")
    trades_path, quarantine, ckpt = (os.path.join(base, n) for n in ("trades", "quarantine", "ckpt"))
    # First run sees two files, one per micro-batch, then stops.
    first = stream.message_stream(spark, os.path.join(src_folder, "part[01]"), max_files_per_trigger=1)
    stream.start_ingest(first, trades_path, quarantine, ckpt).awaitTermination()
    # A replay of an already written batch must not add duplicates.
    replay = read_table(spark, root, "trade_messages").where(F.col("record_id") < 0).unionByName(
        spark.read.parquet(os.path.join(src_folder, "part1")))
    stream.TradeIngestWriter(trades_path, quarantine)(replay, 1)
    # Restart from the checkpoint with all files: only the new ones are read.
    rest = stream.message_stream(spark, os.path.join(src_folder, "part*"), max_files_per_trigger=1)
    stream.start_ingest(rest, trades_path, quarantine, ckpt).awaitTermination()

    got = stream.read_trades(spark, trades_path)
    want = trades.deduplicated_trades(read_table(spark, root, "trade_messages"))
    assert got.count() == got.select("trade_id").distinct().count()
    assert normalized_rows(spark_rows(got)) == normalized_rows(spark_rows(want.select(*got.columns)))
    bad = spark.read.parquet(quarantine)
    parsed = trades.parse_messages(read_table(spark, root, "trade_messages"))
    assert bad.count() == parsed.where(F.col("status") != "good").count()
    assert bad.count() == bad.select("record_id").distinct().count()


def test_ingest_keeps_only_the_text_of_bad_messages(spark):
    # Made-up messages: one good, one without a price.
    texts = [json.dumps({"trade_id": i, "sym": "AAA", "ts": "2024-01-02T10:00:00.000000", "px": px, "qty": 5}) for i, px in ((1, 2.5), (2, None))]
    at = dt.datetime(2024, 1, 2, 10)
    rows = [{"record_id": i, "kafka_partition": 0, "kafka_offset": i, "msg_key": "AAA", "payload": text, "ingest_ts": at}
            for i, text in enumerate(texts)]
    batch = spark.createDataFrame([tuple(r.get(n) for n in TRADE_MESSAGES_SCHEMA.fieldNames()) for r in rows], TRADE_MESSAGES_SCHEMA)
    base = tempfile.mkdtemp(prefix="feed-")
    kept = []

    class Watched(stream.TradeIngestWriter):
        def _write_trades(self, spark, parsed):
            kept.extend(parsed.orderBy("record_id").select("payload").collect())
            super()._write_trades(spark, parsed)

    Watched(os.path.join(base, "trades"), os.path.join(base, "quarantine"))(batch, 0)
    assert [r.payload for r in kept] == [None, texts[1]]
    assert [r.payload for r in spark.read.parquet(os.path.join(base, "quarantine")).collect()] == [texts[1]]
    assert [r.trade_id for r in stream.read_trades(spark, os.path.join(base, "trades")).collect()] == [1]


def test_a_batch_looks_up_only_trades_of_its_times(spark, root):
    table = os.path.join(tempfile.mkdtemp(prefix="repeats-"), "trades")
    writer = stream.TradeIngestWriter(table, table + "-bad")
    messages = read_table(spark, root, "trade_messages")
    writer(messages, 0)
    stored = spark.read.schema(stream.STORED_TRADES_SCHEMA).parquet(table)
    some = stored.where(F.col("trade_id") % 997 == 5).persist()
    found = stream.possible_repeats(stored, some)
    assert some.join(found, "trade_id", "left_anti").count() == 0
    assert found.count() < stored.count() / 10
    writer(messages.where("record_id % 50 = 7"), 1)  # redeliveries of scattered times
    assert spark.read.schema(stream.STORED_TRADES_SCHEMA).parquet(table).count() == stored.count()
    assert stream.possible_repeats(stored, some.limit(0)).count() == 0


def test_stretches_are_joined_over_the_smallest_gaps():
    stretches = [(0, 5), (7, 9), (30, 31), (32, 40), (100, 100)]
    assert stream.joined_stretches(stretches, 9) == stretches
    assert stream.joined_stretches(stretches, 3) == [(0, 9), (30, 40), (100, 100)]
    assert stream.joined_stretches(stretches, 1) == [(0, 100)] and stream.joined_stretches([], 3) == []


def test_minute_bars_do_not_depend_on_batching(spark, root):
    base = tempfile.mkdtemp(prefix="bars-")
    src_folder = _split_messages(spark, root, 4)
    all_messages = read_table(spark, root, "trade_messages")
    want = trades.minute_bars(trades.on_time_for_minute_bars(trades.deduplicated_trades(all_messages)))
    bars_path, state = os.path.join(base, "minute"), os.path.join(base, "state")
    # One arrival slice per micro-batch, with a stop and restart in between.
    first = stream.message_stream(spark, os.path.join(src_folder, "part[01]"), max_files_per_trigger=1)
    stream.start_minute_bars(first, bars_path, state).awaitTermination()
    rest = stream.message_stream(spark, os.path.join(src_folder, "part*"), max_files_per_trigger=1)
    for _ in range(2):  # a run without new messages changes nothing
        stream.start_minute_bars(rest, bars_path, state).awaitTermination()
        got = stream.read_minute_bars(spark, bars_path, state)
        assert normalized_rows(spark_rows(got)) == normalized_rows(spark_rows(want.select(*got.columns)))


def test_minute_bars_after_a_stop_within_a_minute(spark, tmp_path):
    """A stop after every one of a few made-up messages changes no bar."""
    at = dt.datetime(2008, 9, 1, 14, 0)
    offsets = [5, 20, 50, 55, 61, 62, 900, 901]
    for n, seconds in enumerate(offsets):
        ts = at + dt.timedelta(seconds=seconds)
        payload = json.dumps({"trade_id": n, "sym": "ABC", "ts": ts.isoformat(timespec="microseconds"), "px": 10.0 + n % 3, "qty": 1})
        (spark.createDataFrame([(n, 0, n, "ABC", payload, ts)], TRADE_MESSAGES_SCHEMA).coalesce(1).write.mode("append")
         .parquet(str(tmp_path / "messages")))
        stream.start_minute_bars(stream.message_stream(spark, str(tmp_path / "messages")), str(tmp_path / "bars"), str(tmp_path / "state")).awaitTermination()
    got = stream.read_minute_bars(spark, str(tmp_path / "bars"), str(tmp_path / "state")).orderBy("minute").collect()
    minutes = [[10.0 + n % 3 for n, s in enumerate(offsets) if s // 60 == m] for m in (0, 1, 15)]
    assert [tuple(r)[2:] for r in got] == [(p[0], max(p), min(p), p[-1], len(p), len(p)) for p in minutes]


def test_late_trades_update_their_daily_bar(spark, root, monkeypatch):
    base = tempfile.mkdtemp(prefix="days-")
    table, bars, state = (os.path.join(base, n) for n in ("trades", "bars", "state"))
    monkeypatch.setattr(stream, "MERGED_BATCHES", 2)  # six batches: parts of three levels
    every = trades.deduplicated_trades(read_table(spark, root, "trade_messages")).withColumn("trade_date", F.to_date("trade_ts"))
    for part in range(6):  # a part of every day's trades arrives after its bars were stored
        fresh = every.where(F.col("trade_id") % 6 == part)
        fresh.write.mode("append").partitionBy("trade_date").parquet(table)
        stream.start_daily_bars(stream.trade_stream(spark, table), bars, state).awaitTermination()
        if part % 2:
            continue
        stream.DailyBarWriter(bars)(fresh, part)  # the last batch once more, as after a failure
        want = trades.daily_bars(stream.read_trades(spark, table))
        got = stream.read_daily_bars(spark, bars)
        assert normalized_rows(spark_rows(got)) == normalized_rows(spark_rows(want.select(*got.columns)))
    assert {p.name for p in pathlib.Path(bars).iterdir() if p.is_dir()} == {"level=0", "level=1", "level=2"}


def test_merge_is_idempotent_and_order_free(spark, root):
    clean = prices.clean_bars_from_raw(read_table(spark, root, "market_csv"))
    want = normalized_rows(spark_rows(latest.merged_bars(clean)))
    cols = ["series_id", "date", "close", "source_file", "line_no", "loaded_at"]

    one = os.path.join(tempfile.mkdtemp(prefix="merge-"), "t")
    merge_into_table(spark, clean, one)
    merge_into_table(spark, clean, one)
    assert normalized_rows(spark_rows(spark.read.parquet(one).select(*cols))) == want

    two = os.path.join(tempfile.mkdtemp(prefix="merge-"), "t")
    restated = F.col("source_file").contains("_rev1")
    merge_into_table(spark, clean.where(restated), two)       # later files first
    merge_into_table(spark, clean.where(~restated), two)
    assert normalized_rows(spark_rows(spark.read.parquet(two).select(*cols))) == want
