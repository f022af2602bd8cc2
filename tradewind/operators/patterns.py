"""Past price patterns that look like the latest one of each series.

A pattern is a run of successive closes, scaled to between 0 and 1.  The means of its
segments bound the distance of two patterns from below, which rules out most of them;
the others are compared close by close.  Every task keeps the nearest series of each
latest pattern, so what is shuffled does not grow with the pairs of series.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from tradewind.operators.chunks import with_halo
from tradewind.operators.windows import index_bars
from tradewind.session import scratch_path, ship_package

#: Closes of a pattern, and of each segment whose mean is compared first.
LENGTH, SEGMENT = 60, 10
#: Matches for each series.
MATCHES = 5
#: Latest patterns that are searched for at a time, and distances computed at a time.
SEARCHED, COMPARED = 4096, 1 << 16
#: Decimals of a distance; more are rounding errors.
_DECIMALS = 9


def scaled_patterns(closes: np.ndarray) -> np.ndarray:
    """Rows of closes scaled so that the lowest is 0 and the highest 1; all 0.5 if equal, NaN if one is infinite."""
    low, high = closes.min(axis=1, keepdims=True), closes.max(axis=1, keepdims=True)
    with np.errstate(invalid="ignore"):
        scaled = np.where(high > low, (closes - low) / np.where(high > low, high - low, 1), 0.5)
    scaled[~np.isfinite(closes).all(axis=1)] = np.nan
    return scaled


def segment_means(patterns: np.ndarray) -> np.ndarray:
    return patterns.reshape(len(patterns), -1, SEGMENT).mean(axis=2)


def nearest_patterns(latest: np.ndarray, past: np.ndarray, allowed: np.ndarray, within: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """For each latest pattern, the nearest allowed past one (the last of equally near ones) no farther than ``within``."""
    a, b = segment_means(latest), segment_means(past)
    lower = SEGMENT * ((a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T)
    lower = np.where(allowed, lower, np.inf)
    rows, first = np.arange(len(latest)), lower.argmin(axis=1)
    upper = np.minimum(within**2, np.where(allowed[rows, first], ((latest - past[first])**2).sum(axis=1), np.inf))
    row, at = np.nonzero(lower <= np.where(np.isfinite(upper), upper, np.finfo(float).max)[:, None] + 1e-6)
    distance = np.concatenate([np.zeros(0), *(
        np.sqrt(((latest[row[i:i + COMPARED]] - past[at[i:i + COMPARED]])**2).sum(axis=1)) for i in range(0, len(row), COMPARED))])
    distance = distance.round(_DECIMALS)
    order = np.lexsort((-at, distance, row))
    _, starts = np.unique(row[order], return_index=True)
    for i in order[starts]:
        if distance[i] <= within[row[i]]:
            yield int(row[i]), int(at[i]), float(distance[i])


def _latest_patterns(indexed: DataFrame) -> DataFrame:
    """``series_id``, ``last`` (index), ``day`` and ``closes`` of the latest pattern of each series."""
    last = indexed.groupBy("series_id").agg(F.max("idx").alias("last"), F.max("date").alias("day"))
    return (indexed.join(last, "series_id").where(F.col("idx") > F.col("last") - LENGTH)
            .groupBy("series_id", "last", F.unix_date("day").alias("day"))
            .agg(F.sort_array(F.collect_list(F.struct("idx", "close")))["close"].alias("closes"))
            .where(F.size("closes") == LENGTH))


def similar_patterns(bars: DataFrame) -> DataFrame:
    """The five series with the past pattern most like each series' latest one.

    ``bars`` has one row per ``series_id`` and ``date``.  A past pattern counts if
    the bar after it is no later than the latest bar of the series that looks for
    it; patterns of that series itself may not overlap its latest one.  Returns
    ``series_id``, ``rank``, ``match_series``, ``match_end``, ``distance`` and
    ``next_change``, the relative change of the next close (null if not finite).
    """
    spark = bars.sparkSession
    ship_package(spark)
    indexed = index_bars(bars.select("series_id", "date", "close"))
    path = scratch_path(spark, "price_chunks")
    run = F.sort_array(F.collect_list(F.struct("idx", F.unix_date("date").alias("day"), "close")))
    (with_halo(indexed, LENGTH).groupBy("series_id", "_chunk").agg(run.alias("run"))
     .select("series_id", F.col("run")[0]["idx"].alias("first"), F.col("run.day").alias("days"), F.col("run.close").alias("closes"))
     .write.parquet(path))
    chunks = spark.read.parquet(path)
    latest = _latest_patterns(indexed).persist()
    try:
        blocks = max(1, -(-latest.count() // SEARCHED))
        block = F.pmod(F.xxhash64("series_id"), F.lit(blocks))
        found = reduce(DataFrame.union, [_matches(chunks, latest.where(block == i).toPandas()) for i in range(blocks)])
    finally:
        latest.unpersist()
    # A long series lies in several tasks, each of which found its own nearest pattern.
    best = F.min_by(F.struct("match_end", "distance", "next_change"), F.struct("distance", -F.unix_date("match_end")))
    rank = F.row_number().over(Window.partitionBy("series_id").orderBy("m.distance", "match_series"))
    return (found.groupBy("series_id", "match_series").agg(best.alias("m")).withColumn("rank", rank).where(F.col("rank") <= MATCHES)
            .select("series_id", "rank", "match_series", "m.match_end", "m.distance", "m.next_change"))


def _matches(chunks: DataFrame, latest: pd.DataFrame) -> DataFrame:
    """The nearest series of each latest pattern among the chunks of each task."""
    latest = latest.reset_index(drop=True)
    wanted = scaled_patterns(np.array(latest["closes"].tolist(), dtype=float).reshape(-1, LENGTH))
    known = chunks.sparkSession.sparkContext.broadcast((latest.drop(columns="closes"), wanted))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        latest, wanted = known.value
        names, last, day = (latest[c].to_numpy() for c in ("series_id", "last", "day"))
        best: list[dict[str, tuple]] = [{} for _ in names]
        within = np.full(len(names), np.inf)
        for chunk in (row for batch in batches for row in batch.itertuples()):
            closes, days = np.asarray(chunk.closes, dtype=float), np.asarray(chunk.days)
            if len(closes) <= LENGTH:
                continue
            past = scaled_patterns(np.lib.stride_tricks.sliding_window_view(closes[:-1], LENGTH))
            end = np.arange(LENGTH - 1, len(closes) - 1)
            for start in range(0, len(names), 256):
                part = slice(start, start + 256)
                allowed = days[end + 1] <= day[part, None]
                allowed &= (names[part, None] != chunk.series_id) | (chunk.first + end <= last[part, None] - LENGTH)
                allowed &= ~np.isnan(past[:, 0]) & ~np.isnan(wanted[part, :1])
                for row, at, distance in nearest_patterns(np.nan_to_num(wanted[part]), np.nan_to_num(past), allowed, within[part]):
                    mine, at = best[start + row], end[at]
                    match = (distance, -int(days[at]), chunk.series_id, closes[at], closes[at + 1])
                    mine[chunk.series_id] = min(match, mine.get(chunk.series_id, match))
                    if len(mine) > MATCHES:
                        del mine[max(mine, key=lambda name: (mine[name][0], name))]
                    if len(mine) == MATCHES:
                        within[start + row] = max(m[0] for m in mine.values())
        rows = [(name, series, -day, distance, float(np.float64(after) / before - 1) if before else None)
                for name, mine in zip(names, best) for distance, day, series, before, after in mine.values()]
        yield pd.DataFrame(rows, columns=["series_id", "match_series", "day", "distance", "next_change"])

    finite = F.when(F.abs("next_change") < float("inf"), F.col("next_change"))
    return (chunks.mapInPandas(search, "series_id string, match_series string, day int, distance double, next_change double")
            .select("series_id", "match_series", F.date_from_unix_date("day").alias("match_end"), "distance", finite.alias("next_change")))
