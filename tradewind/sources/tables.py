"""Reading the raw tables.

Raw tables are Parquet files named after the table inside one folder, or
historic market CSV files.  Readers always pass an explicit schema so no job
pays for (or depends on) schema inference.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradewind.session import scratch_path

# Columns of a historic daily-bar CSV file, all kept as text.
MARKET_CSV_FIELDS = ["ticker", "date", "open", "high", "low", "close", "adj_close", "volume"]

MARKET_CSV_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in MARKET_CSV_FIELDS])

# The raw daily-bar table: every CSV line with its file, line number and load time.
MARKET_ROWS_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType(), True),
     T.StructField("line_no", T.LongType(), True)]
    + list(MARKET_CSV_SCHEMA.fields)
    + [T.StructField("loaded_at", T.TimestampNTZType(), True)])

# Text standing for "no value" inside the CSV reader; never part of real data.
NULL_MARKER = "\\N"

TRADE_MESSAGES_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType(), True),
    T.StructField("kafka_partition", T.IntegerType(), True),
    T.StructField("kafka_offset", T.LongType(), True),
    T.StructField("msg_key", T.StringType(), True),
    T.StructField("payload", T.StringType(), True),
    T.StructField("ingest_ts", T.TimestampNTZType(), True),
])


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table ``<root>/<name>.parquet``.

    Timestamps stored without a zone are read as ``timestamp_ntz``.
    """
    df = spark.read.parquet(table_path(root, name))
    casts = [F.col(f.name).cast(T.TimestampNTZType()).alias(f.name)
             if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
             for f in df.schema.fields]
    return df.select(*casts)


# Text stays as written: padding and quoted empty strings; an empty field is null.
CSV_OPTIONS = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "nullValue": NULL_MARKER, "emptyValue": ""}
MOST_COLUMNS = 32


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files under ``path`` with ``file``, ``line_no`` (from 1) and ``modified``.

    Large files are read in blocks by many tasks.  The lines are stored first, so
    that each keeps its place in its block; the counts of the blocks before it
    then give its number.  There is one count for each block of a file, few
    enough to be broadcast.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_modification_time").alias("modified"), F.monotonically_increasing_id().alias("place"), "value")
    stored = scratch_path(spark, "csv-lines")
    lines.write.parquet(stored)
    lines = spark.read.schema(lines.schema).parquet(stored)
    blocks = lines.groupBy("file", "block").agg(F.min("place").alias("first"), F.count("*").alias("lines"))
    before = F.sum("lines").over(Window.partitionBy("file").orderBy("block")) - F.col("lines")
    blocks = blocks.select("file", "block", (before - F.col("first") + 1).alias("shift"))
    return (lines.join(F.broadcast(blocks), ["file", "block"])
            .select("file", (F.col("place") + F.col("shift")).alias("line_no"), "modified", "value"))


def csv_records(lines: DataFrame) -> DataFrame:
    """Join lines that belong to one record because a quoted field holds a line break.

    A line with an odd number of quotes opens such a record and the next one
    closes it; the record has the number of its first line.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    odd = lines.filter(quotes % 2 == 1).select("file", "line_no")
    if odd.isEmpty():
        return lines
    pair = F.floor((F.row_number().over(Window.partitionBy("file").orderBy("line_no")) - 1) / 2)
    broken = (odd.withColumn("pair", pair).groupBy("file", "pair").agg(F.min("line_no").alias("first"), F.max("line_no").alias("last"))
              .select("file", "first", F.explode(F.sequence("first", "last")).alias("line_no")))
    marked = lines.join(broken, ["file", "line_no"], "left")
    whole = (marked.filter("first is not null").groupBy("file", F.col("first").alias("line_no"))
             .agg(F.first("modified").alias("modified"),
                  F.array_join(F.sort_array(F.collect_list(F.struct("line_no", "value")))["value"], "\n").alias("value")))
    return marked.filter("first is null").drop("first").unionByName(whole)


def scan_market_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder or glob of headered daily-bar CSV files, one row per record.

    Gives each record's file, the number of its line (the header is line 1) and
    the time at which the file landed (UTC), beside its fields, all as text.
    Columns are found by their name in the file's header, whatever their order,
    case and spacing ("Adj Close"); those that a file lacks are null, but a file
    without a ticker column is named after its instrument.  Blank lines are
    skipped but counted.
    """
    columns = F.from_csv("value", ", ".join(f"c{i} string" for i in range(MOST_COLUMNS)), CSV_OPTIONS)
    records = (csv_records(numbered_lines(spark, path)).filter(F.trim("value") != "")
               .select("file", "line_no", "modified", columns.alias("row"))
               .select("file", "line_no", "modified", F.array(*[F.col(f"row.c{i}") for i in range(MOST_COLUMNS)]).alias("fields")))
    plain = lambda name: F.regexp_replace(F.lower(name), "[^a-z0-9]", "")
    headers = records.filter("line_no = 1").select("file", F.transform("fields", plain).alias("names"))
    rows = records.filter("line_no > 1").join(F.broadcast(headers), "file")

    def field(name: str) -> Column:
        place = F.array_position("names", name.replace("_", ""))
        return F.when(place > 0, F.get("fields", place.cast("int") - 1))

    instrument = F.regexp_extract("file", r"([^/]*?)(?:\.[^./]*)?$", 1)
    ticker = F.when(F.array_contains("names", "ticker"), field("ticker")).otherwise(instrument)
    landed = F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("modified").cast(T.TimestampNTZType()))
    return rows.select(F.col("file").alias("source_file"), "line_no", ticker.alias("ticker"),
                       *[field(name).alias(name) for name in MARKET_CSV_FIELDS[1:]], landed.alias("loaded_at"))
