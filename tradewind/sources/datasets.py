"""Prepared datasets and report tables: writing and reading them back.

A prepared dataset is a folder with two Parquet tables:

    <root>/rows/split=train|validation|test/...   prepared rows, partitioned by split
    <root>/scaler/...                             per-series (series_id, lo, hi)

Writes use ``overwrite`` mode, so no stale split or file survives a rewrite.
Reading one split filters on the partition column, so Spark lists and reads
only that split's folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROW_COLUMNS = ["series_id", "date", "idx", "split", "close", "scaled"]
REQUIRED_SPLIT_COLUMNS = ["series_id", "idx", "close", "scaled"]


class MissingColumnsError(ValueError):
    """A stored dataset lacks columns a reader needs."""


def rows_path(root: str) -> str:
    return os.path.join(root, "rows")


def scaler_path(root: str) -> str:
    return os.path.join(root, "scaler")


def write_price_splits(prepared: DataFrame, root: str) -> None:
    """Write prepared rows partitioned by split, and the scaler beside them.

    ``prepared`` carries ``lo`` and ``hi`` per row (as produced by
    ``prepare_price_splits``); the scaler table is derived from them.  Both
    writes replace whatever was there.
    """
    # Both writes read the same prepared rows; keep them for the second one.
    prepared = prepared.persist()
    try:
        rows = prepared.select(*ROW_COLUMNS)
        rows.write.mode("overwrite").partitionBy("split").parquet(rows_path(root))
        scaler = prepared.groupBy("series_id").agg(F.first("lo").alias("lo"), F.first("hi").alias("hi"))
        scaler.write.mode("overwrite").parquet(scaler_path(root))
    finally:
        prepared.unpersist()


def read_price_splits(spark: SparkSession, root: str) -> DataFrame:
    """All stored rows, in the prepared layout."""
    return spark.read.parquet(rows_path(root)).select(*ROW_COLUMNS)


def read_scaler(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(scaler_path(root)).select("series_id", "lo", "hi")


def read_price_split(spark: SparkSession, root: str, split: str = "validation") -> DataFrame:
    """Rows of one split, failing clearly when required columns are missing.

    The filter on the ``split`` partition column prunes the scan to that
    split's folder.  Nothing is substituted when the data is unusable.
    """
    df = spark.read.parquet(rows_path(root))
    missing = [c for c in REQUIRED_SPLIT_COLUMNS if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"dataset at {root} lacks columns {missing}")
    cols = [c for c in ["series_id", "date", "idx", "close", "scaled"] if c in df.columns]
    return df.where(F.col("split") == split).select(*cols)


def publish_table(df: DataFrame, target: str, table_name: str | None = None) -> None:
    """Replace a report table as a whole.

    Writes Parquet at ``target``; with ``table_name`` the data is saved as a
    managed table of the session catalog instead (for dashboards that read
    through the catalog).
    """
    writer = df.write.mode("overwrite")
    if table_name:
        writer.saveAsTable(table_name)
    else:
        writer.parquet(target)
