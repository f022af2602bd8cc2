"""CSV files, stream sinks and reports on small hand-made rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from tradewind.operators.experience import sample_transitions
from tradewind.sources.tables import TRADE_MESSAGES_SCHEMA, scan_market_csv
from tradewind.streaming.trades import TradeIngestWriter


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_market_files_of_other_programs(spark, tmp_path, zone):
    """Made-up files in the forms that exports come in."""
    (tmp_path / "more").mkdir()
    files = {
        "more/all.csv": 'Date,Ticker,Adj Close,Close,Note\n2009-01-05, ABC ,"1,000.5",n/a,"two\n\nlines"\n\n2009-01-06,DEF,"",,"a ""b"""\n',
        "XYZ.csv": "\ufeffdate,open,high,low,close,volume\r\n" + "".join(f"2009-02-{i % 28 + 1:02},{i},2,3,{i},5\r\n" for i in range(5000)),
    }
    landed = dt.datetime(2009, 3, 8, 2, 30, 1, tzinfo=dt.timezone.utc)
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
        os.utime(tmp_path / name, (landed.timestamp(), landed.timestamp()))
    settings = {"spark.sql.session.timeZone": zone, "spark.sql.files.maxPartitionBytes": "20000", "spark.sql.files.openCostInBytes": "1"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        rows = scan_market_csv(spark, str(tmp_path)).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert {r.loaded_at for r in rows} == {landed.replace(tzinfo=None)}
    got = {name: sorted(tuple(r)[1:-1] for r in rows if r.source_file.endswith(name)) for name in files}
    assert got["more/all.csv"] == [(2, " ABC ", "2009-01-05", None, None, None, "n/a", "1,000.5", None),
                                   (6, "DEF", "2009-01-06", None, None, None, None, "", None)]
    assert got["XYZ.csv"] == [(i + 2, "XYZ", f"2009-02-{i % 28 + 1:02}", str(i), "2", "3", str(i), None, "5") for i in range(5000)]


def test_messages_of_different_partitions_are_kept_apart(spark, tmp_path):
    writer = TradeIngestWriter(str(tmp_path / "trades"), str(tmp_path / "bad"))
    cached = spark.sparkContext._jsc.getPersistentRDDs().size()
    for batch, partitions in enumerate([(0, 1), (1, 2), (3,), (3,)]):
        rows = [(5, p, 5, "K", "{broken", dt.datetime(2008, 9, 1, 14)) for p in partitions]
        writer(spark.createDataFrame(rows, TRADE_MESSAGES_SCHEMA), batch)
    assert spark.read.parquet(str(tmp_path / "bad")).count() == 4
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == cached


def test_samples_hold_the_smallest_draws(spark):
    rows = [("a", 1, s, i) for i, s in enumerate(range(60, 100))] + [("few", 1, s, 100 + s) for s in range(5)]
    df = spark.createDataFrame(rows, "agent_id string, episode int, step int, exp_id long").withColumn("ticker", F.lit("T"))
    got = sample_transitions(df, k=8).collect()
    assert len(got) == 8 and {r.agent_id for r in got} == {"a"}
    assert max(r.u for r in got) <= sorted(r.u for r in sample_transitions(df, k=40).collect())[8]
