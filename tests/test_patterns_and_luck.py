"""Similar price patterns and shifted strategies against plain loops, on made-up prices."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from tradewind.operators import chunks, luck, patterns

DAY = dt.date(2001, 1, 1)


def plain_profit(close, action):
    entry, profit = None, 0.0
    for price, now in zip(close, action):
        if now == 1 and entry is None:
            entry = price
        elif now == 2 and entry is not None:
            profit, entry = profit + price - entry, None
    return profit


def test_luck_equals_a_loop_over_shifts(spark):
    rng = random.Random(4)
    ledgers = {("a", "X"): [(10.0, 1), (12.0, 2), (9.0, 1), (15.0, 2), (20.0, 0)], ("hold", "X"): [(5.0 + i, 0) for i in range(9)],
               ("short", "X"): [(1.0, 1), (2.0, 0)], ("infinite", "X"): [(1.0, 1), (math.inf, 2), (2.0, 0)]}
    ledgers |= {("r", str(i)): [(rng.uniform(1, 9), rng.randrange(3)) for _ in range(3 + 7 * i)] for i in range(6)}
    rows = [(*key, n, *bar) for key, bars in ledgers.items() for n, bar in enumerate(bars)]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "strategy string, series_id string, bar_no long, close double, action int")
    got = {(r.strategy, r.series_id): tuple(r)[2:] for r in luck.luck_test(frame).collect()}
    assert got[("a", "X")] == pytest.approx((8, 3, 2 / 3, 0.5)) and got[("hold", "X")] == (0, 7, 0, 1)
    want = {}
    for key, bars in ledgers.items():
        close, action = [b[0] for b in bars[:-1]], [b[1] for b in bars[:-1]]
        if len(bars) >= 3 and math.inf not in close:
            total = plain_profit(close, action)
            others = [plain_profit(close, action[-s:] + action[:-s]) for s in range(1, len(action))]
            want[key] = (total, len(others), sum(others) / len(others), (1 + sum(x > total - 1e-6 for x in others)) / len(action))
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)


def plain_matches(series):
    def scaled(closes):
        low, high = min(closes), max(closes)
        return None if math.isinf(high) else np.array([(x - low) / (high - low) if high > low else 0.5 for x in closes])

    size = patterns.LENGTH
    for name, bars in series.items():
        latest = scaled([c for _, c in bars[-size:]]) if len(bars) >= size else None
        if latest is None:
            continue
        nearest = []
        for other, past in series.items():
            found = []
            for end in range(size - 1, len(past) - 1):
                pattern = scaled([c for _, c in past[end - size + 1:end + 1]])
                if pattern is not None and past[end + 1][0] <= bars[-1][0] and (other != name or end <= len(bars) - 1 - size):
                    change = past[end + 1][1] / past[end][1] - 1 if past[end][1] else None
                    found.append((round(float(np.sqrt(((latest - pattern)**2).sum())), 9), -end, past[end][0], change))
            if found:
                nearest.append((min(found)[0], other, *min(found)[2:]))
        for rank, (distance, other, day, change) in enumerate(sorted(nearest)[:5], 1):
            yield name, rank, other, day, distance, None if change is None or math.isinf(change) else change


def test_similar_patterns_equal_full_search(spark, monkeypatch):
    rng = random.Random(6)
    series = {}
    for i in range(8):
        price, day, bars = 50.0, DAY + dt.timedelta(rng.randrange(40)), []
        for _ in range([59, 60, 61, 150, 200, 260, 300, 330][i]):
            price, day = price * rng.uniform(0.97, 1.031), day + dt.timedelta(rng.choice([1, 1, 3]))
            bars.append((day, price))
        series[f"S{i}"] = bars
    series["copy"] = [(day, 4 * price) for day, price in series["S7"]]
    series["flat"] = [(DAY + dt.timedelta(i), 7.0) for i in range(200)]
    series["odd"] = [(day, {100: math.inf, 170: 0.0}.get(i, price)) for i, (day, price) in enumerate(series["S5"])]
    frame = spark.createDataFrame([(name, *bar) for name, bars in series.items() for bar in bars], "series_id string, date date, close double")
    monkeypatch.setattr(chunks, "CHUNK_ROWS", 64)
    monkeypatch.setattr(patterns, "SEARCHED", 4)
    got = sorted(map(tuple, patterns.similar_patterns(frame.repartition(3)).collect()))
    want = sorted(plain_matches(series))
    assert [r[:4] for r in got] == [r[:4] for r in want]
    assert [r[4:] for r in got] == [pytest.approx(r[4:]) for r in want]
    assert patterns.similar_patterns(frame.limit(0)).count() == 0
