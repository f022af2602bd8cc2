"""Near-duplicate documents by min-max hashing of five-word shingles.

Each permutation of the shingle hashes gives two signature values, its minimum
and its maximum, so 64 permutations fill a signature of 128 values.  Bands of
two minima and two maxima nominate groups of documents; links are then decided
on the full shingle sets.  A pair at the similarity limit of 0.75 shares no
band with a probability of 0.000005.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window as W, functions as F

from tradewind.llm.components import connected_components
from tradewind.llm.words import mix, shingle_set
from tradewind.session import checkpoint_dir, ship_package

PERMUTATIONS = 64
BANDS = 32
#: Documents of a group that one task compares with each other.
BLOCK = 512
#: What tells rows apart: different texts may share an id.
_ROW = ["doc_id", "text_hash"]

_random = np.random.default_rng(20)
_FACTORS = _random.integers(0, 2**32, PERMUTATIONS, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _random.integers(0, 2**32, PERMUTATIONS, dtype=np.uint32)


def min_max_signature(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Minimum and maximum of a non-empty shingle set under every permutation."""
    low = np.full(PERMUTATIONS, 2**32 - 1, dtype=np.uint32)
    high = np.zeros(PERMUTATIONS, dtype=np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(values), 8192):
        permuted = values[start:start + 8192, None] * _FACTORS + _SHIFTS
        low = np.minimum(low, permuted.min(axis=0))
        high = np.maximum(high, permuted.max(axis=0))
    return low, high


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit key per band, made of two minima and two maxima."""
    low, high = (x.astype(np.uint64).reshape(BANDS, 2) for x in min_max_signature(shingles))
    keys = mix((low[:, 0] << np.uint64(32)) | low[:, 1]) + ((high[:, 0] << np.uint64(32)) | high[:, 1])
    return mix(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [shingle_set(text) for text in batch["text"]]
        yield pd.DataFrame({
            "doc_id": batch["doc_id"],
            "text_hash": batch["text_hash"],
            "n_shingles": [len(s) for s in sets],
            "content": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
            "bands": [band_keys(s) if len(s) else None for s in sets],
        })


def link_sets(ids: np.ndarray, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Link sets whose intersection is at least 0.75 of their union.

    Returns the ids of linked sets and, for each, the smallest id that it
    reaches; sets that are the smallest of their component are left out.
    """
    sizes = np.array([len(s) for s in sets])
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = counts[column] > 1
    row, column = row[shared], (np.cumsum(counts > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        part = slice(*np.searchsorted(column, [start, start + 4096]))
        member = np.zeros((len(sets), 4096), dtype=np.float32)
        member[row[part], column[part] - start] = 1
        common += member @ member.T
    linked = 100 * common >= 75 * (sizes[:, None] + sizes - common)
    np.fill_diagonal(linked, True)
    least = ids
    while True:
        reached = np.where(linked, least, np.iinfo(np.int64).max).min(axis=1)
        if (reached == least).all():
            break
        least = reached
    return ids[least < ids], least[least < ids]


def _link(group: pd.DataFrame) -> pd.DataFrame:
    group = group.drop_duplicates(_ROW).sort_values(_ROW)
    a, b = link_sets(np.arange(len(group)), [shingle_set(text) for text in group["text"]])
    ids, hashes = (group[column].to_numpy() for column in _ROW)
    return pd.DataFrame({"a_id": ids[a], "a_hash": hashes[a], "b_id": ids[b], "b_hash": hashes[b]})


def _candidate_cells(classes: DataFrame) -> DataFrame:
    """Place each class in the comparison cells of its groups.

    A group is the classes that share a band key; groups with equal members, as
    told by two hashes of them, count once.  A group of more than ``BLOCK`` members is dealt into blocks,
    and each pair of blocks is a cell, so that every pair still meets in a
    task of bounded size.
    """
    member = classes.select(*_ROW, F.explode("bands").alias("band"))
    hashes = [F.bit_xor(F.xxhash64(*_ROW, F.lit(seed))).alias(f"hash{seed}") for seed in (1, 2)]
    groups = (member.groupBy("band").agg(F.count("*").alias("members"), *hashes).filter("members > 1")
              .groupBy("members", "hash1", "hash2").agg(F.min("band").alias("band")))
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64(*_ROW, F.lit("block")), blocks)
    return (member.join(groups, "band")
            .withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .select(*_ROW, "band", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose shingle sets overlap by 0.75 or more.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    per input row: ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id`` (smallest ``doc_id`` reachable over links, itself
    included) and ``kept`` (whether that is its own id).

    A text of fewer than five words is one shingle; a null or blank text has
    none and is linked with nothing.  A row without ``doc_id`` is linked with
    nothing, has no component and is kept.  Rows that repeat both id and text get
    equal results; different texts with one id are judged each for itself.
    """
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    return _judged(docs).select("doc_id", "n_shingles", "component_id", kept.alias("kept"))


def _judged(docs: DataFrame) -> DataFrame:
    """Size and component of each row, with the hash of its text and whether it is the first of its component."""
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_dir(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    signed = texts.mapInPandas(
        _sign, "doc_id long, text_hash long, n_shingles long, content binary, bands array<long>").checkpoint()

    # Documents with equal sets form a class, compared through its first row by id.
    known = signed.filter("doc_id is not null and content is not null")
    classes = known.groupBy("content").agg(F.min(F.struct(*_ROW)).alias("leader"))
    leaders = known.join(classes.select("leader.*", "content"), [*_ROW, "content"]).dropDuplicates(_ROW)
    cells = _candidate_cells(leaders).checkpoint()
    # Rows that repeat a document meet in one task after the shuffle, and one of them goes on.
    compared = texts.join(cells, _ROW, "left_semi").dropDuplicates(_ROW)
    links = (compared.join(cells, _ROW).groupBy("band", "low", "high")
             .applyInPandas(_link, "a_id long, a_hash long, b_id long, b_hash long")
             .select(*[F.struct(F.col(f"{end}_id").alias("doc_id"), F.col(f"{end}_hash").alias("text_hash")).alias(end)
                       for end in "ab"]))
    roots = connected_components(links)

    placed = (classes.join(roots, classes["leader"] == roots["node"], "left")
              .select("content", F.coalesce("root", "leader").alias("first")))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("first.doc_id", "doc_id"))
    is_first = (F.col("doc_id") == F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))
    return (signed.join(placed, "content", "left")
            .select(*_ROW, "n_shingles", component.alias("component_id"),
                    (F.col("doc_id").isNull() | F.coalesce(is_first, F.lit(True))).alias("first")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document of each group of near duplicates, with all its columns.

    Exact repeats of a row's id and text are dropped too.  Rows without an id
    are kept.
    """
    dropped = _judged(docs).filter("not first").select(*_ROW).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"))
    named = (rows.filter("doc_id is not null").join(dropped, _ROW, "left_anti")
             .withColumn("copy", F.row_number().over(W.partitionBy(*_ROW).orderBy("doc_id"))).filter("copy = 1"))
    return named.select("row.*").union(docs.filter("doc_id is null"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table under ``root``."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
