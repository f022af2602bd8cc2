"""Mix the sources of a corpus to target weights by a low-discrepancy schedule.

Each source's documents are put in random order, laid end to end and cut into
blocks of equally many words.  The multiples of the golden ratio, modulo one,
are mapped through the cumulative weights of the sources: each point gives the
next place in the mix to a source, and any stretch of the mix is close to the
weights.  The places of a source take its blocks in turn, over again when the
target exceeds the source.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window as W, functions as F

from tradewind.session import checkpoint_dir, scratch_path, ship_package

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 1024
#: Weights of the sources in code point order, repeated as often as needed.
WEIGHTS = (3.0, 1.0, 2.0)
#: Words of the mix for each word of the corpus, and the most that a source is repeated.
SHARE, REPEATS = 1.5, 2.0
#: Places that each source gets beyond its need: more than the points ever stray from the weights.
SPARE = 24
_BINS = 4096
_CHUNK = 1 << 18
_GOLDEN = 0x9E3779B97F4A7C15  # 2**64 divided by the golden ratio


def capped_targets(sizes: Sequence[float], weights: Sequence[float], total: float, most: Sequence[float]) -> np.ndarray:
    """Share ``total`` by weight, but give none more than ``most``; the excess goes to the rest."""
    sizes, weights, most = (np.asarray(x, dtype=float) for x in (sizes, weights, most))
    target, capped = np.zeros(len(sizes)), np.zeros(len(sizes), dtype=bool)
    while not capped.all():
        left = total - most[capped].sum()
        target = np.where(capped, most, weights * left / weights[~capped].sum())
        if not (over := ~capped & (target > most)).any():
            break
        capped |= over
        target = np.where(capped, most, target)
    return target


def source_targets(sized: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   repeats: float = REPEATS) -> pd.DataFrame:
    """One row per source, in code point order with null last: ``source``, ``source_size`` and ``target``."""
    sources = (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
               .orderBy(F.col("source").asc_nulls_last()).toPandas())
    sizes = sources["source_size"].to_numpy(dtype=float)
    weigh = [weights[i % len(weights)] for i in range(len(sources))]
    sources["target"] = capped_targets(sizes, weigh, share * sizes.sum(), repeats * sizes)
    return sources


def laid_out(sized: DataFrame, seed: int) -> DataFrame:
    """Add ``start``, the words before a document in its source's random order.

    Sums of small bins of the order are added up first, so no task holds a source.
    The order depends on ids and texts, so rows without an id are spread too.
    """
    sized = sized.withColumn("draw", F.xxhash64("doc_id", "text_hash", F.lit(seed))).withColumn("bin", F.pmod("draw", F.lit(_BINS)))
    bins = sized.groupBy("source_no", "bin").agg(F.sum("size").alias("words"))
    before = F.sum("words").over(W.partitionBy("source_no").orderBy("bin")) - F.col("words")
    bins = bins.select("source_no", "bin", before.alias("before"))
    within = W.partitionBy("source_no", "bin").orderBy("draw", "doc_id", "size").rowsBetween(W.unboundedPreceding, 0)
    return (sized.withColumn("upto", F.sum("size").over(within)).join(bins, ["source_no", "bin"])
            .withColumn("start", F.col("before") + F.col("upto") - F.col("size")).drop("draw", "bin", "upto", "before", "text_hash"))


def schedule(spark: SparkSession, sources: pd.DataFrame, block: int = BLOCK_WORDS) -> DataFrame:
    """The places of the mix: ``place``, ``source_no``, ``pass_no``, ``block_no`` and ``words``.

    ``pass_no`` counts how often the source has been used up before, ``words``
    how much of the block is taken: all of it, but for the place at which a
    source reaches its target.
    """
    size = sources["source_size"].to_numpy(dtype=np.int64)
    target = np.rint(sources["target"].to_numpy()).astype(np.int64)
    blocks = np.maximum(1, -(-size // block))
    full, rest = target // np.maximum(size, 1), target % np.maximum(size, 1)
    needed = np.where(target > 0, full * blocks + -(-rest // block), 0)
    places = needed + SPARE * (needed > 0)
    upto, total = np.cumsum(places), int(places.sum())

    def drawn(chunk: int) -> tuple[np.ndarray, np.ndarray]:
        place = np.arange(chunk * _CHUNK, min((chunk + 1) * _CHUNK, total), dtype=np.uint64)
        points = (place * np.uint64(_GOLDEN)).astype(np.float64) / 2.0**64
        return place.astype(np.int64), np.searchsorted(upto, np.minimum(points * total, total - 0.5), side="right")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for chunk in batch["id"]:
                n = np.bincount(drawn(chunk)[1], minlength=len(upto))
                yield pd.DataFrame({"chunk": chunk, "source_no": np.arange(len(n)), "n": n})

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for chunk, ranks in zip(batch["chunk"], batch["ranks"]):
                place, source = drawn(chunk)
                order = np.argsort(source, kind="stable")
                first = np.searchsorted(source[order], np.arange(len(upto)))
                rank = np.empty(len(order), dtype=np.int64)
                rank[order] = np.arange(len(order)) - first[source[order]]
                rank += np.array([r["before"] for r in ranks])[source]
                passes, block_no = rank // blocks[source], rank % blocks[source]
                left = target[source] - passes * size[source] - block_no * block
                words = np.minimum(left, np.minimum(block, size[source] - block_no * block))
                out = pd.DataFrame({"place": place, "source_no": source, "pass_no": passes, "block_no": block_no, "words": words})
                yield out[words > 0]

    chunks = spark.range(-(-total // _CHUNK))
    before = F.sum("n").over(W.partitionBy("source_no").orderBy("chunk")) - F.col("n")
    ranks = (chunks.mapInPandas(count, "chunk long, source_no int, n long").withColumn("before", before)
             .groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("source_no", "before"))).alias("ranks")))
    return ranks.mapInPandas(deal, "place long, source_no int, pass_no int, block_no long, words long")


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, repeats: float = REPEATS,
                block: int = BLOCK_WORDS, seed: int = 11, keep: Sequence[str] = ()) -> DataFrame:
    """Lay out the mix of a corpus as the stretches of documents that follow each other.

    Reads ``doc_id``, ``text`` and ``source``.  Returns a row for each stretch:
    ``doc_id``, ``source``, ``row`` (one number for each input row), ``size``,
    ``start`` (in its source), ``source_size``, ``target``, ``place`` (position of the stretch's
    block in the mix), ``pass_no``, and the words ``first`` to ``last`` (from
    0, end exclusive) of the document.  A document that the mix leaves out has
    one row with null ``place``, ``first`` and ``last``.  The columns named in
    ``keep`` are carried along.

    A null text has no words; a null source is a source of its own, the last.
    Sources get one row each on the driver, like the weights they are given.
    The same rows, weights and seed give the same mix.
    """
    spark = docs.sparkSession
    ship_package(spark)
    sized = docs.select("doc_id", "source", *keep, F.xxhash64("text").alias("text_hash"),
                        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                        F.monotonically_increasing_id().alias("row"))
    checkpoint_dir(spark)
    sized = sized.checkpoint()  # each text is counted once, and each row keeps its number
    sources = source_targets(sized, weights, share, repeats)
    known = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(sources.astype(object).where(sources.notna(), None).itertuples(index=False))],
        "source_no int, source string, source_size long, target double")
    sized = (sized.join(F.broadcast(known), sized["source"].eqNullSafe(known["source"])).drop(known["source"]))
    blocks = F.sequence(F.floor(F.col("start") / block), F.floor((F.col("start") + F.col("size") - 1) / block))
    pieces = laid_out(sized, seed).withColumn("block_no", F.explode_outer(F.when(F.col("size") > 0, blocks)))
    placed = pieces.join(schedule(spark, sources, block), ["source_no", "block_no"], "left")
    first = F.greatest(F.col("block_no") * block - F.col("start"), F.lit(0))
    last = F.least(F.col("block_no") * block + F.col("words") - F.col("start"), F.col("size"))
    taken = F.col("place").isNotNull() & (last > first)
    return placed.select(*keep, "doc_id", "source", "row", "size", "start", "source_size", "target",
                         *[F.when(taken, c).alias(n) for n, c in (
                             ("place", F.col("place")), ("pass_no", F.col("pass_no")), ("first", first), ("last", last))])


def words_taken(mix: DataFrame) -> DataFrame:
    """Per document, the words that a mix takes of it, repeats counted."""
    return (mix.groupBy("row")
            .agg(*[F.first(name).alias(name) for name in ("doc_id", "source", "size", "source_size", "target")],
                 F.coalesce(F.sum(F.col("last") - F.col("first")), F.lit(0)).alias("taken"))
            .select("doc_id", "size", "source_size", "target", "taken", "source"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much the default mix takes of every document of the ``documents`` table under ``root``."""
    return words_taken(mix_sources(spark.read.parquet(f"{root}/documents.parquet")))


def mixed_texts(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with the columns of ``docs``.

    Takes the options of ``mix_sources``.  The document in which a source
    reaches its target is whole: it is in if at least half of it is taken.
    Documents without words are left out.  Rows that repeat an id, or have none,
    are mixed one by one: the rows are stored with a key of their own first.
    The result is sorted by the place at which each copy starts in the mix.
    """
    spark = docs.sparkSession
    keyed = docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("key"))
    path = scratch_path(spark, "rows-to-mix")
    keyed.write.parquet(path)
    keyed = spark.read.schema(keyed.schema).parquet(path)
    taken = mix_sources(keyed.select("document.doc_id", "document.text", "document.source", "key"), keep=["key"], **options)
    copies = (taken.filter("place is not null").groupBy("key", "pass_no")
              .agg(F.max(2 * F.col("last") >= F.col("size")).alias("whole"), F.min("place").alias("place"),
                   F.min("start").alias("start"))
              .filter("whole").select("key", "place", "start"))
    return keyed.join(copies, "key").orderBy("place", "start").select("document.*")
