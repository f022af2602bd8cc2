"""Splitting long series into chunks so that no series has to fit in one task.

A window partitioned by ``series_id`` sends a whole series to one task.  When
one series holds a large share of all rows, that task becomes the job.  The
helpers here keep per-series order semantics while partitioning by
``(series, chunk)``:

``dense_index``  a 0-based index per series: rows are bucketed by a coarse key
                 that follows the order (e.g. the month of the date), each
                 bucket is counted, running bucket offsets come from the small
                 counts table, and rows are numbered within their bucket.
``with_halo``    once rows carry an index, chunks of ``size`` consecutive rows
                 are formed and the last ``halo`` rows of each chunk are copied
                 into the next one, so a trailing frame of up to ``halo`` rows
                 is complete inside every chunk.  Only the chunk's own rows are
                 kept after the window.
``backfill_across_chunks``  the next usable value of a series: inside the chunk
                 first, then from the first usable value of a later chunk,
                 carried over one row per chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per chunk for trailing windows; the copied halo (at most the look-back
# length) is a small fraction of it.
CHUNK_ROWS = 8192


def dense_index(df: DataFrame, keys: list[str], order: list[str], bucket: Column,
                out: str = "idx", count_as: str | None = None, min_max: str | None = None) -> DataFrame:
    """0-based position of each row within its key group, in ``order``.

    ``bucket`` must be non-decreasing along ``order`` (for example the month
    of the date when ordering by date first).  Rows are numbered within
    ``(keys, bucket)``; the bucket counts come from those numbered rows (the
    row shuffle is reused, the input is read once), and each row is shifted
    by the count of its group's earlier buckets.  A group larger than any one
    task is thus split by bucket.

    Optionally adds the group's row count (``count_as``) and the group's
    ``lo``/``hi`` of column ``min_max``, computed from the same bucket table.
    """
    staged = df.withColumn("_bucket", bucket)
    local = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    numbered = staged.withColumn("_local", F.row_number().over(local))
    aggs = [F.max("_local").alias("_n")]
    if min_max:
        aggs += [F.min(min_max).alias("_blo"), F.max(min_max).alias("_bhi")]
    counts = numbered.groupBy(*keys, "_bucket").agg(*aggs)
    group = Window.partitionBy(*keys)
    earlier = group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    cols = [*keys, "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off")]
    if count_as:
        cols.append(F.sum("_n").over(group).alias(count_as))
    if min_max:
        cols += [F.min("_blo").over(group).alias("lo"), F.max("_bhi").over(group).alias("hi")]
    offsets = counts.select(*cols)
    joined = numbered.join(offsets, keys + ["_bucket"])
    return (joined.withColumn(out, (F.col("_off") + F.col("_local") - 1).cast("long"))
            .drop("_bucket", "_off", "_local"))


def with_halo(df: DataFrame, halo: int, idx: str = "idx", size: int | None = None) -> DataFrame:
    """Rows with ``_chunk`` and ``_own``, plus copies of each chunk's last ``halo`` rows
    in the next chunk (``_own`` false)."""
    size = size or CHUNK_ROWS
    if halo > size:
        raise ValueError(f"halo {halo} exceeds chunk size {size}")
    chunk = F.floor(F.col(idx) / F.lit(size)).cast("long")
    if halo == 0:
        return df.withColumn("_chunk", chunk).withColumn("_own", F.lit(True))
    # One pass: rows near a chunk's end are emitted twice (own chunk, next chunk).
    near_end = F.pmod(F.col(idx), F.lit(size)) >= size - halo
    shifts = F.when(near_end, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    return (df.withColumn("_shift", F.explode(shifts))
            .withColumn("_chunk", chunk + F.col("_shift"))
            .withColumn("_own", F.col("_shift") == 0)
            .drop("_shift"))


def chunk_window(keys: list[str], idx: str = "idx") -> Window:
    """Window over one chunk of each key group, ordered by index."""
    return Window.partitionBy(*keys, "_chunk").orderBy(idx)


def own_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col("_own")).drop("_chunk", "_own")


def backfill_across_chunks(df: DataFrame, usable: Column, out: str, keys: list[str], idx: str = "idx",
                           size: int | None = None) -> DataFrame:
    """``out`` = ``usable`` where not null, else the nearest later non-null ``usable``
    of the same key group (null if none)."""
    size = size or CHUNK_ROWS
    staged = df.withColumn("_chunk", F.floor(F.col(idx) / F.lit(size)).cast("long")).withColumn("_u", usable)
    later = (Window.partitionBy(*keys, "_chunk").orderBy(F.col(idx).desc())
             .rowsBetween(Window.unboundedPreceding, 0))
    local = staged.withColumn("_local", F.last("_u", ignorenulls=True).over(later))
    # One row per chunk: its first usable value (null when it has none),
    # aggregated from the windowed rows so the row shuffle is reused.
    ordering = F.when(F.col("_u").isNotNull(), F.col(idx))
    firsts = local.groupBy(*keys, "_chunk").agg(F.min_by("_u", ordering).alias("_first"))
    after = (Window.partitionBy(*keys).orderBy(F.col("_chunk").desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    carry_all = firsts.select(*keys, "_chunk", F.last("_first", ignorenulls=True).over(after).alias("_carry"))
    joined = local.join(carry_all, keys + ["_chunk"], "left")
    return joined.withColumn(out, F.coalesce(F.col("_local"), F.col("_carry"))).drop(
        "_chunk", "_u", "_local", "_carry")
