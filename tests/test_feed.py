"""Trade-feed jobs: streamed results match plain SQL; sketches stay within their error bounds."""

from __future__ import annotations

import math

import pytest

from tests.conftest import assert_same, duck_rows
from tradewind.plans import feed

CASES = [
    (feed.ingest_trade_stream, feed.TRADES_SQL),
    (feed.stream_daily_bars, feed.DAILY_BARS_SQL),
    (feed.stream_minute_bars, feed.MINUTE_BARS_SQL),
    (feed.late_trade_report, feed.LATE_TRADES_SQL),
    (feed.trade_feed_quality, feed.FEED_QUALITY_SQL),
    (feed.reconcile_trade_vs_csv_close, feed.RECONCILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_feed_job_matches_sql(spark, root, duck, job, sql):
    assert_same(job(spark, root), duck, sql)


def test_approx_distinct_within_five_percent(spark, root, duck):
    got = {(r.venue, r.trade_date): (r.approx_trades, r.messages)
           for r in feed.approx_distinct_trades(spark, root).collect()}
    exact = duck_rows(duck, f"""
        select venue, trade_ts::date as trade_date, count(distinct trade_id) as n, count(*) as m
        from ({feed.PARSED_MESSAGES_SQL}) x where parsable group by venue, trade_ts::date""",
                      ["venue", "trade_date", "n", "m"])
    assert len(got) == len(exact)
    for venue, day, n, m in exact:
        approx, messages = got[(venue, day)]
        assert messages == m
        assert abs(approx - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark, root, duck):
    got = {(r.symbol, r.trade_date): r for r in feed.approx_trade_price_quantiles(spark, root).collect()}
    prices = duck_rows(duck, f"select symbol, trade_ts::date as d, list(price order by price) as p "
                             f"from ({feed.TRADES_SQL}) t group by symbol, trade_ts::date",
                       ["symbol", "d", "p"])
    assert len(got) == len(prices)
    for symbol, day, sorted_prices in prices:
        row = got[(symbol, day)]
        n = len(sorted_prices)
        assert row.n == n
        for q, value in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, p in enumerate(sorted_prices) if p == value]
            assert ranks, f"{value} is not a trade price of {symbol} {day}"
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1e-9


def test_delays_do_not_depend_on_the_session_time_zone(spark, root, duck):
    # The feed spans a daylight-saving change in this zone (late October).
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        assert_same(feed.late_trade_report(spark, root), duck, feed.LATE_TRADES_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_price_bands_are_within_a_hundredth_of_their_rank(spark):
    """Made-up trades: one symbol with more a day than a summary holds, one with few and a gap."""
    import bisect
    import datetime as dt
    import math
    import random

    from tradewind.operators import trades as ops
    rng = random.Random(5)
    prices = {("BIG", d): [round(rng.lognormvariate(3, 1), 2) for _ in range(3000)] for d in range(5)}
    prices |= {("FEW", d): [float(rng.randrange(9)) for _ in range(d % 3 + 1)] for d in range(30) if d != 7}
    day = lambda d: dt.date(2008, 9, 1) + dt.timedelta(days=d)
    rows = [(s, dt.datetime.combine(day(d), dt.time(14)), p) for (s, d), found in prices.items() for p in found]
    summaries = ops.daily_price_summaries(spark.createDataFrame(rows, "symbol string, trade_ts timestamp_ntz, price double"))
    got = ops.rolling_price_bands(summaries, 4).collect()
    assert {(r.symbol, r.trade_date) for r in got} == {(s, day(d)) for s, d in prices}
    for r in got:
        window = [d for s, d in sorted(prices) if s == r.symbol and day(d) <= r.trade_date][-4:]
        held = sorted(p for d in window for p in prices[r.symbol, d])
        assert (r.first_date, r.n) == (day(window[0]), len(held))
        for q, value in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            low, high = bisect.bisect_left(held, value) + 1, bisect.bisect_right(held, value)
            wanted = math.ceil(round(q * len(held), 9))
            assert low <= high and low - 0.01 * len(held) <= wanted <= high + 0.01 * len(held)
