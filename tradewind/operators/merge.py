"""Upserting daily closes into a persistent keyed table.

The table holds one row per ``(series_id, date)`` and is partitioned by the
bar's year.  A merge touches only the year partitions that the incoming rows
fall in: those partitions are read, combined with the incoming rows, resolved
to the latest version per key, and rewritten with dynamic partition
overwrite.  Other years are never read or rewritten, so a daily increment
costs one year of one table, not the whole history.

The result depends only on the set of rows ever merged (latest wins by
``loaded_at``, then ``source_file``, then ``line_no``), so merging the same
files again, in another order or in other batches gives the same table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.operators.latest import merged_bars
from tradewind.session import checkpoint_dir

TABLE_COLUMNS = ["series_id", "date", "close", "source_file", "line_no", "loaded_at"]


def _existing(spark: SparkSession, table: str) -> DataFrame | None:
    try:
        return spark.read.parquet(table)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def merge_into_table(spark: SparkSession, clean_rows: DataFrame, table: str) -> None:
    """Insert new keys and update changed ones from clean daily rows.

    ``clean_rows`` must already be clean (ticker, date and a usable close), so
    an invalid later close can never replace a valid earlier one.
    """
    checkpoint_dir(spark)
    incoming = merged_bars(clean_rows).withColumn("year", F.year("date"))
    current = _existing(spark, table)
    if current is None:
        combined = incoming
    else:
        # Only the partitions of the incoming years are read: the touched years
        # (a calendar-bounded list) filter the partition column.
        years = [r[0] for r in incoming.select("year").distinct().collect()]
        touched = current.where(F.col("year").isin(years))
        combined = merged_bars(touched.select(*TABLE_COLUMNS).unionByName(incoming.select(*TABLE_COLUMNS))) \
            .withColumn("year", F.year("date"))
    # The checkpoint cuts the lineage back to the table's own files, so the
    # partitions being replaced are not read while they are overwritten.
    resolved = combined.select(*TABLE_COLUMNS, "year").checkpoint(eager=True)
    (resolved
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("year")
     .parquet(table))
