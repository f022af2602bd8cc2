"""Identify languages by compression.

Each language has a dictionary of sample text.  A text is compressed with every
dictionary in turn; the one that makes it smallest names its language.  If the
runner-up comes close, the answer is marked as not reliable.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

from tradewind.session import ship_package

UNDETERMINED = "und"
#: Documents sampled for each language on average.
SAMPLE_DOCUMENTS = 120
#: Long texts are compressed piece by piece, so that the dictionary matters throughout.
PIECE = 8192
LEVEL = 3
#: The least saving over the runner-up, as a share of its size, of a reliable answer.
MARGIN = 0.02
_OTHER = re.compile(r"[\W\d_]+")


def learn_dictionaries(docs: DataFrame) -> dict[str, bytes]:
    """Sample text of each ``lang`` in ``docs``, the whole texts of about ``SAMPLE_DOCUMENTS`` documents of it.

    A hash of its id draws a document with the same chance as all others of its
    language, so that no task ranks a whole language.  Languages with fewer
    documents use them all.  Documents without a language or text teach nothing.
    """
    taught = docs.filter("lang is not null and text is not null").select("doc_id", "lang", "text")
    sizes = taught.groupBy("lang").agg(F.count(F.lit(1)).alias("_size"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(2**40)) / 2**40
    drawn = taught.join(F.broadcast(sizes), "lang").filter(place * F.col("_size") < SAMPLE_DOCUMENTS)
    return {lang: plain_letters("\n".join(rows.sort_values(["doc_id", "text"])["text"]))
            for lang, rows in drawn.select("lang", "doc_id", "text").toPandas().groupby("lang")}


def plain_letters(text: str) -> bytes:
    """Lower-cased text with everything but letters reduced to single spaces."""
    return _OTHER.sub(" ", text.lower()).encode()


class Classifier:
    """Compressors of all languages, made once in each task."""

    def __init__(self, dictionaries: dict[str, bytes]) -> None:
        self.languages = sorted(dictionaries)
        self.compressors = []
        for lang in self.languages:
            known = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=LEVEL)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=known, write_content_size=False))

    def classify(self, text: str | None) -> tuple[str, float]:
        """The language and how much smaller it makes the text than the runner-up, 0 to 1."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        data = plain_letters(text)
        pieces = [data[i:i + PIECE] for i in range(0, len(data), PIECE)]
        sizes = np.array([sum(len(c.compress(piece)) for piece in pieces) for c in self.compressors])
        order = np.argsort(sizes, kind="stable")
        if len(order) == 1:
            return self.languages[0], 1.0
        return self.languages[order[0]], 1 - float(sizes[order[0]] / sizes[order[1]])


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """Name the language of every whole text.

    Returns the columns of ``docs`` but ``text``, and ``lang_pred``, ``score``
    (saving over the runner-up, 0 to 1) and ``reliable`` (whether it exceeds
    ``MARGIN``).  A null text or one without letters is ``und``.  Equal sizes go
    to the language that comes first in the alphabet.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(dictionaries)

    @F.pandas_udf("lang_pred string, score double")
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        classifier = Classifier(shared.value)
        for texts in batches:
            yield pd.DataFrame([classifier.classify(text) for text in texts], columns=["lang_pred", "score"])

    rest = [c for c in docs.columns if c not in ("text", "lang_pred", "score", "reliable")]
    judged = docs.select(F.struct(*rest).alias("row"), classify("text").alias("found"))
    return judged.select("row.*", "found.*", (F.col("found.score") >= MARGIN).alias("reliable"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Languages of the ``documents`` table under ``root``, learned from three quarters of it.

    ``held_out`` marks the quarter whose languages were never looked at.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    return identify_languages(docs.select("doc_id", "held_out", "text"), learn_dictionaries(docs.filter("not held_out")))
