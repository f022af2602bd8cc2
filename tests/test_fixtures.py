"""Small hand-computed cases for the operators, on rows built in the tests."""

from __future__ import annotations

import datetime as dt

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tradewind.functions import rl
from tradewind.operators import prices as P
from tradewind.operators import windows as W
from tradewind.operators.latest import latest_signals, merged_bars

DAY0 = dt.date(2008, 1, 1)


def raw_rows(spark, rows):
    """Raw daily-bar rows (ticker, date text, close text) with tie-order fields."""
    data = [("f.csv", i + 2, t, d, c, dt.datetime(2009, 1, 1)) for i, (t, d, c) in enumerate(rows)]
    return spark.createDataFrame(
        data, "source_file string, line_no long, ticker string, date string, close string, loaded_at timestamp_ntz")


def series(spark, values, sid="S"):
    rows = [(sid, DAY0 + dt.timedelta(days=i), float(v), "f.csv", i + 2, dt.datetime(2009, 1, 1))
            for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows, "series_id string, date date, close double, source_file string, line_no long, "
              "loaded_at timestamp_ntz")


def test_dirty_rows_clean_to_three_scaled_closes(spark):
    # Made-up dirty rows: a missing close, a bad date, 'n/a' and 'NaN' closes.
    raw = raw_rows(spark, [("T", "2008-01-04", "30"), ("T", "2008-01-02", "10"), ("T", "2008-01-03", "15"),
                           ("T", "2008-01-07", None), ("T", "bad-date", "20"), ("T", "2008-01-08", "n/a"),
                           ("T", "2008-01-09", "NaN")])
    prepared = P.prepare_price_splits(P.clean_bars_from_raw(raw)).orderBy("idx").collect()
    assert [r.close for r in prepared] == [10.0, 15.0, 30.0]
    assert [r.scaled for r in prepared] == [0.0, 0.25, 1.0]
    reasons = sorted(r.reason for r in P.quarantine_bad_price_rows(raw).collect())
    assert reasons == ["bad_close", "bad_close", "bad_close", "bad_date"]


def test_parsers_never_raise_on_junk(spark):
    df = spark.createDataFrame([(v,) for v in ["2008-1-4", "2008/01/04", "01/04/2008", "", "#N/A", "2008-02-30",
                                               None, "2008-01-04"]], "t string")
    got = [r.d for r in df.select(P.parse_date("t").alias("d")).collect()]
    assert got == [None] * 7 + [dt.date(2008, 1, 4)]
    closes = spark.createDataFrame([(v,) for v in [" 12.5 ", "NaN", "1,234.50", "12,34", "-", "n/a", "", None,
                                                   "0.00", "1e3", "Infinity"]], "t string")
    vals = [r.c for r in closes.select(P.cast_close("t").alias("c")).collect()]
    assert vals[0] == 12.5 and np.isnan(vals[1])
    assert vals[2:8] == [None] * 6
    assert vals[8:] == [0.0, 1000.0, None]


def test_constant_series_scales_to_half_and_back(spark):
    clean = series(spark, [5, 5])
    scaler = P.minmax_fit(clean)
    scaled = P.minmax_transform(P.row_index(clean), scaler)
    assert [r.scaled for r in scaled.collect()] == [0.5, 0.5]
    back = P.minmax_inverse(scaled, scaler, cols=("scaled",)).collect()
    assert [r.scaled for r in back] == [5.0, 5.0]


@pytest.mark.parametrize("n,sizes", [(1, (0, 0, 1)), (10, (7, 1, 2)), (90, (62, 13, 15)), (1000, (700, 150, 150))])
def test_split_sizes_truncate_doubles(spark, n, sizes):
    row = P.split_sizes(series(spark, range(n))).first()
    assert (row.train_size, row.val_size, row.test_size) == sizes
    labels = [r.split for r in P.chronological_split(series(spark, range(n))).orderBy("idx").collect()]
    assert labels == ["train"] * sizes[0] + ["validation"] * sizes[1] + ["test"] * sizes[2]


def test_rolling_mean_and_backfill(spark):
    indexed = P.row_index(series(spark, range(1, 8)))
    rows = P.smoothed(indexed, "close", 5).orderBy("idx").collect()
    assert [r.mean5 for r in rows] == [None, None, None, None, 3.0, 4.0, 5.0]
    assert [r.smoothed for r in rows] == [3.0, 3.0, 3.0, 3.0, 3.0, 4.0, 5.0]


def test_sequence_windows(spark):
    prepared = P.row_index(series(spark, range(1, 6))).withColumn("split", F.lit("train")) \
        .withColumn("scaled", F.col("close"))
    rows = W.sequence_windows(prepared, 3).orderBy("idx").collect()
    assert [(list(r.x), r.y) for r in rows] == [([1.0, 2.0, 3.0], 4.0), ([2.0, 3.0, 4.0], 5.0)]
    assert W.sequence_windows(prepared, 5).count() == 0


def test_rl_formulas(spark):
    df = spark.createDataFrame([([1.0, 3.0, 3.0], 4.0, [1.0, 2.0, -1.0])], "q array<double>, r double, nq array<double>")
    row = df.select(rl.greedy_action("q").alias("g"),
                    rl.td_target("r", "nq", F.lit(False)).alias("t"),
                    rl.td_target("r", "nq", F.lit(True)).alias("td"),
                    rl.epsilon_after(F.lit(0)).alias("e0"), rl.epsilon_after(F.lit(50)).alias("e50"),
                    rl.epsilon_after(F.lit(919)).alias("e919"), rl.epsilon_after(F.lit(5000)).alias("e5k")).first()
    assert row.g == 1
    assert row.t == pytest.approx(5.9) and row.td == 4.0
    assert row.e0 == 1.0 and round(row.e50, 6) == 0.778313 and round(row.e919, 6) == 0.009986
    assert row.e5k == row.e919
    loss = spark.createDataFrame([([0.0, 2.9, 1.0], 1, 5.9)], "q array<double>, a int, t double") \
        .select(rl.td_loss("q", "a", "t").alias("l")).first().l
    assert loss == pytest.approx(3.0)


def test_keyed_uniform_matches_duckdb(spark):
    keys = [("agent-01", 3, 61), ("x", 0, 0), ("QZX", 919, 118)]
    df = spark.createDataFrame(keys, "a string, e int, s int")
    got = [r.u for r in df.select(rl.keyed_uniform(42, "a", "e", "s").alias("u")).collect()]
    con = duckdb.connect()
    want = [con.execute("select ('0x' || substr(md5(?), 1, 8))::bigint / 4294967296::double",
                        [f"42|{a}|{e}|{s}"]).fetchone()[0] for a, e, s in keys]
    assert got == pytest.approx(want, abs=0)
    assert all(0 <= u < 1 for u in got)


def loop_profit(closes, actions):
    """Plain step loop: long-only, one unit, the last bar untraded."""
    position, entry, profit = 0, 0.0, 0.0
    for c, a in zip(closes[:-1], actions[:-1]):
        if a == 1 and position == 0:
            position, entry = 1, c
        elif a == 2 and position == 1:
            profit += c - entry
            position = 0
    return profit


def test_checkpoint_folder_is_shared_and_reused(spark):
    from tradewind.session import checkpoint_dir, scratch_path
    first = checkpoint_dir(spark)
    assert first == checkpoint_dir(spark)
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(first) and b.startswith(first)


def test_split_dataset_rewrites_whole_and_checks_columns(spark, tmp_path):
    from tradewind.sources import datasets
    root = str(tmp_path / "ds")
    first = P.prepare_price_splits(series(spark, range(20), "A"))
    datasets.write_price_splits(first, root)
    # A rewrite holding only train rows must leave no stale validation or test split.
    second = P.prepare_price_splits(series(spark, [1.0], "B")).withColumn("split", F.lit("train"))
    datasets.write_price_splits(second, root)
    back = datasets.read_price_splits(spark, root).collect()
    assert [(r.series_id, r.split) for r in back] == [("B", "train")]
    assert datasets.read_price_split(spark, root, "validation").count() == 0
    # Made-up broken dataset without the scaled column: reading must fail, not substitute data.
    broken = str(tmp_path / "broken")
    first.drop("scaled").write.partitionBy("split").parquet(datasets.rows_path(broken))
    with pytest.raises(datasets.MissingColumnsError):
        datasets.read_price_split(spark, broken)
