"""Reports on daily closes: against their SQL, on odd tables, and on small hand-computed cases."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import assert_same
from tests.test_odd_tables import odd_duck, odd_root
from tradewind.operators import reports as ops
from tradewind.plans import reports

CASES = [
    (reports.price_spike_report, reports.PRICE_SPIKES_SQL),
    (reports.close_revision_history, reports.CLOSE_REVISIONS_SQL),
    (reports.extend_daily_closes, reports.EXTENDED_CLOSES_SQL),
    (reports.profit_by_market, reports.PROFIT_BY_MARKET_SQL),
    (reports.series_gap_report, reports.SERIES_GAPS_SQL),
    (reports.assemble_features, reports.FEATURE_VECTORS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, root, duck, odd_root, odd_duck, job, sql):
    assert_same(job(spark, root), duck, sql)
    assert_same(job(spark, odd_root), odd_duck, sql)


def test_spike_is_measured_against_its_neighbours(spark):
    bars = [("S", dt.date(2020, 1, i + 1), float(c)) for i, c in enumerate([20, 21, 2100, 22, 20])]
    bars.append(("single", dt.date(2020, 1, 1), 0.0))
    got = ops.price_spikes(spark.createDataFrame(bars, "series_id string, date date, close double")).collect()
    assert [(r.series_id, r.close, r.typical) for r in got] == [("S", 2100.0, 20.5)]


def test_close_that_changes_back_has_three_versions(spark):
    at = lambda hour: dt.datetime(2020, 1, 2, hour)
    rows = [("S", dt.date(2020, 1, 1), c, "f", 1, at(h)) for h, c in [(1, 5.0), (2, 5.0), (3, 6.0), (4, 5.0)]]
    clean = spark.createDataFrame(rows, "series_id string, date date, close double, source_file string, "
                                        "line_no long, loaded_at timestamp_ntz")
    got = sorted((r.valid_from, r.valid_to, r.close) for r in ops.close_revisions(clean).collect())
    assert got == [(at(1), at(3), 5.0), (at(3), at(4), 6.0), (at(4), None, 5.0)]


def test_holes_run_over_weekends(spark):
    # Listed Monday 6 to Friday 17 January 2020; bars on Tuesday 7, Thursday 9, Saturday 11 and Tuesday 14.
    listed = spark.createDataFrame([(1, "S", dt.date(2020, 1, 6), dt.date(2020, 1, 18)), (2, "none", dt.date(2020, 1, 14), None)],
                                   "instrument_id long, ticker string, listed_on date, delisted_on date")
    bars = spark.createDataFrame([("S", dt.date(2020, 1, d), 1.0) for d in (7, 9, 11, 14)], "series_id string, date date, close double")
    got = sorted(tuple(r) for r in ops.series_gaps(listed, bars).collect())
    assert got == [(1, "S", 10, 7, 3, 2), (2, "none", 1, 1, 0, 0)]
