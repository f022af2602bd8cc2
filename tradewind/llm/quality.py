"""Grade documents by ordinal regression on graded ratings.

The ratings rise from junk (0) over readable but abusive text (1) to clean text
(2).  One weight per hashed feature gives a document a single score; ordered
thresholds cut it into grades: the log-odds of reaching grade k are the score
less threshold k.  That gives the expected grade and, for selection, the
probability of reaching a given grade.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tradewind.llm.words import hash_words, split_words
from tradewind.session import ship_package

FEATURES = 2**18
#: Labelled documents that the model is fitted on at most, drawn by a hash of their ids.
SAMPLE = 12_000
#: Documents are kept if they reach the top grade with this probability.
KEEP_FROM = 0.6
_PUNCTUATION = b".,;:!?\"'()[]{}<>*#$%&|-_"


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


class OrdinalModel(NamedTuple):
    """Shared feature weights and one ascending threshold for each grade above 0."""

    weights: np.ndarray
    thresholds: np.ndarray

    def reach(self, features: np.ndarray) -> np.ndarray:
        """The probabilities of reaching each grade above 0."""
        if not len(features):
            return np.zeros(len(self.thresholds))
        return _logistic(self.weights[features].sum() - self.thresholds)


def text_features(text: str | None) -> np.ndarray:
    """Distinct hashed features of a whole text, none if it has no words.

    They are its words without punctuation, the symbols that words end with, and
    how much it repeats itself: distinct words in tenths of all words.
    """
    every = split_words(text)
    words = set(every)
    plain = {w.strip(_PUNCTUATION) for w in words}
    endings = {b"\0" + w[-3:] for w in words if not w[-1:].isalnum() and w[-1] < 128}
    variety = {b"\0variety%d" % (10 * len(words) // len(every))} if every else set()
    return np.unique(hash_words([*plain, *endings, *variety]) % np.uint64(FEATURES)).astype(np.int32)


def fit_ordinal(rows: list[np.ndarray], grades: np.ndarray, steps: int = 200, rate: float = 0.1,
                sparsity: float = 5e-4, seen: int = 20) -> OrdinalModel:
    """Fit shared weights and ordered thresholds by gradient steps on the whole sample.

    Features of fewer than ``seen`` rows get no weight; ``sparsity`` is the
    penalty that sets the weights of uninformative ones to zero.
    """
    grades = np.asarray(grades, dtype=np.int64)
    top = max(1, int(grades.max(initial=1)))
    weights, cuts = np.zeros(FEATURES), np.arange(top) - float(top)
    flat = np.concatenate([*rows, np.zeros(0, dtype=np.int32)])
    owner = np.repeat(np.arange(len(rows)), [len(row) for row in rows])
    frequent = np.flatnonzero(np.bincount(flat, minlength=FEATURES) >= seen)
    if not len(frequent):
        return OrdinalModel(weights, cuts)
    column = np.full(FEATURES, -1)
    column[frequent] = np.arange(len(frequent))
    owner, flat = owner[column[flat] >= 0], column[flat][column[flat] >= 0]
    reached = grades[:, None] >= np.arange(1, top + 1)
    values = np.concatenate([np.zeros(len(frequent)), cuts])
    mean, square = np.zeros(len(values)), np.zeros(len(values))
    for step in range(1, steps + 1):
        score = np.bincount(owner, values[flat], minlength=len(rows))
        miss = (_logistic(score[:, None] - values[-top:]) - reached) / len(rows)
        slope = np.concatenate([np.bincount(flat, miss.sum(axis=1)[owner], minlength=len(frequent)), -miss.sum(axis=0)])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        pace = rate / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        values = values - pace * mean / (1 - 0.9**step)
        values[:-top] = np.sign(values[:-top]) * np.maximum(np.abs(values[:-top]) - pace[:-top] * sparsity, 0)
        values[-top:] = np.sort(values[-top:])
    weights[frequent] = values[:-top]
    return OrdinalModel(weights, values[-top:])


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> OrdinalModel:
    """Fit the grades of labelled documents.

    ``labels`` has ``doc_id``, ``quality`` (0 junk, 1 readable) and ``toxic``
    (1 abusive).  Unrated documents are left out; of the others, at most
    ``sample`` are used.
    """
    ship_package(docs.sparkSession)
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).otherwise(2)
    rated = (labels.filter("doc_id is not null and quality is not null and toxic is not null")
             .select("doc_id", grade.alias("grade")).orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(sample))
    features = F.pandas_udf(lambda texts: texts.map(text_features), "array<int>")
    found = (docs.select("doc_id", "text").join(F.broadcast(rated), "doc_id")
             .select("doc_id", "grade", features("text").alias("features")).toPandas().sort_values(["doc_id", "grade"]))
    return fit_ordinal([np.asarray(row) for row in found["features"]], found["grade"].to_numpy(dtype=np.int64))


def graded(model: OrdinalModel, spark: SparkSession) -> Column:
    """A column with the grades of ``text``: ``expected_grade``, ``p_readable`` and ``p_clean``."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("expected_grade double, p_readable double, p_clean double")
    def grade(texts: pd.Series) -> pd.DataFrame:
        reach = np.array([shared.value.reach(text_features(text)) for text in texts]).reshape(len(texts), -1)
        return pd.DataFrame({"expected_grade": reach.sum(axis=1), "p_readable": reach[:, 0], "p_clean": reach[:, -1]})

    return grade("text")


def grade_documents(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """Grade every document: ``doc_id``, ``expected_grade``, ``p_readable``, ``p_clean`` and ``kept``.

    A null or blank text has grade 0.  Rows that repeat an id are graded one by one.
    """
    return (docs.select("doc_id", graded(model, docs.sparkSession).alias("g"))
            .select("doc_id", "g.*", (F.col("g.p_clean") >= KEEP_FROM).alias("kept")))


def keep_clean(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """The documents that probably reach the top grade, with all their columns."""
    return docs.filter(graded(model, docs.sparkSession)["p_clean"] >= KEEP_FROM)


def document_grades(spark: SparkSession, root: str) -> DataFrame:
    """Grades of the ``documents`` table under ``root``, learned from its ``labels``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return grade_documents(docs, fit_quality(docs, spark.read.parquet(f"{root}/labels.parquet")))
