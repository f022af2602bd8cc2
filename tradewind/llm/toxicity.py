"""Find toxic passages and score documents by them.

Labelled documents give every word its log-odds of standing in a toxic text.  A
Dirichlet prior holds the words that few documents have near zero.  A small cost
for each word makes harmless text fall, so the maximum-scoring segments of a text
are its toxic passages; one linear scan finds all of them.  A long harmless text
has high-scoring segments by chance, so scores are calibrated by the extreme-value
distribution of the best segment of harmless texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tradewind.llm.words import hash_words, split_words
from tradewind.session import ship_package

#: Documents that the prior adds to the counts of every word, dealt to both labels as the words are.
PRIOR = 5.0
#: What each word of a passage costs: more than the log-odds of a word that a few toxic documents have by chance.
WORD_COST = 1.5
#: Words are scored if this share of the toxic documents has them, so at most 500 times as many as such a document has.
LEAST_SHARE = 0.002
#: Documents are predicted toxic from this score on.
TOXIC_FROM = 0.3
#: The evidence is told apart in steps of ``1 / STEPS``, up to ``MOST``.
STEPS, MOST = 4, 40.0
_PUNCTUATION = b".,;:!?\"'()[]{}<>*#$%&|-_"
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


class ToxicityModel(NamedTuple):
    """Word scores by hash, the density of high scores in harmless text (as a logarithm), and the calibration curve."""

    words: np.ndarray
    scores: np.ndarray
    density: float
    evidence: np.ndarray
    probability: np.ndarray


def word_terms(text: str | None) -> np.ndarray:
    """One hash for each word of a whole text, without case and outer punctuation."""
    return hash_words([word.strip(_PUNCTUATION) for word in split_words(text)])


def word_scores(toxic: np.ndarray, clean: np.ndarray, all_toxic: float, all_clean: float) -> np.ndarray:
    """Log-odds of words that so many toxic and clean documents have; 0 for a word that none has."""
    share = all_toxic / (all_toxic + all_clean)
    return np.log((toxic + PRIOR * share) / share) - np.log((clean + PRIOR * (1 - share)) / (1 - share))


def best_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximum-scoring segments of a sequence, as start, end and sum.

    None of them can be extended or cut without losing score, and they do not
    overlap.  Each item is visited once (Ruzzo and Tompa, 1999).
    """
    total = np.cumsum(scores)
    found: list[tuple[int, int, float, float]] = []  # start, end, sum before it, sum up to its end
    lower: list[int] = []  # for each segment, the last earlier one that starts from a lower sum
    for i in np.flatnonzero(scores > 0).tolist():
        segment = (i, i + 1, float(total[i] - scores[i]), float(total[i]))
        while True:
            at = len(found) - 1
            while at >= 0 and found[at][2] >= segment[2]:
                at = lower[at]
            if at < 0 or found[at][3] >= segment[3]:
                break
            segment = (found[at][0], segment[1], found[at][2], segment[3])
            del found[at:], lower[at:]
        found.append(segment)
        lower.append(at)
    return [(start, end, upto - before) for start, end, before, upto in found]


def text_segments(terms: np.ndarray, words: np.ndarray, scores: np.ndarray) -> list[tuple[int, int, float]]:
    """The maximum-scoring segments of a text's words."""
    if not len(terms) or not len(words):
        return []
    place = np.minimum(np.searchsorted(words, terms), len(words) - 1)
    return best_segments(np.where(words[place] == terms, scores[place], 0.0) - WORD_COST)


def text_evidence(density: float, size: int, sums: np.ndarray) -> np.ndarray:
    """Evidence of segments: near 0 for those that a harmless text of ``size`` words has by chance.

    Such a text has ``size * exp(density - s)`` segments of the sum s or more on
    average (Karlin and Altschul, 1990), since the sums are log-odds.
    """
    return np.logaddexp(0, sums - density - np.log(max(size, 1)))


def fit_curve(evidence: np.ndarray, toxic: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising curve of the share of toxic documents over their evidence that fits best."""
    if not count.sum():
        return np.array([0.0, MOST]), np.array([0.0, 1.0])
    rate = toxic.sum() / count.sum()
    pools: list[list[float]] = []
    for x, hits, n in zip(evidence, toxic, count):
        pools.append([x * n, hits + rate, n + 1.0, n])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return np.array([p[0] / p[3] for p in pools]), np.array([p[1] / p[2] for p in pools])


def labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The texts of labelled documents with ``toxic`` and whether they serve to calibrate."""
    known = labels.filter("doc_id is not null and toxic is not null").select("doc_id", (F.col("toxic") == 1).alias("toxic"))
    texts = docs.filter("text is not null").select("doc_id", "text")
    # Labels grow with the corpus, so both sides are shuffled, whatever the size of a trial.
    return texts.join(known.hint("merge"), "doc_id").withColumn("calibrates", _calibrates())


def _calibrates() -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(4)) == 0


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [np.unique(word_terms(text)) for text in batch["text"]]
        terms = np.concatenate([np.zeros(0, dtype=np.uint64), *sets])
        marks = np.repeat(batch["toxic"].to_numpy(dtype=bool), [len(s) for s in sets])
        found, place = np.unique(terms, return_inverse=True)
        toxic = np.bincount(place, marks, minlength=len(found)).astype(np.int64)
        yield pd.DataFrame({"term": found.view(np.int64), "toxic": toxic, "clean": np.bincount(place, minlength=len(found)) - toxic})


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn toxic words and the calibration from all labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0).  Three quarters of the
    documents give the counts of words, the others calibrate.  Documents
    without text or label teach nothing; without any, no text is toxic.
    """
    spark = docs.sparkSession
    ship_package(spark)
    counted = (labelled(docs.filter(~_calibrates()), labels)
               .select("text", "toxic").mapInPandas(_count_words, "term long, toxic long, clean long")
               .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    toxic_docs = labels.filter((F.col("toxic") == 1) & ~_calibrates()).count()
    # One row carries the sums over all words, the others the words frequent enough to be scored.
    frequent = F.col("toxic") >= max(1.0, LEAST_SHARE * toxic_docs)
    table = (counted.groupBy(frequent.alias("scored"), F.when(frequent, F.col("term")).otherwise(0).alias("term"))
             .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).toPandas())
    kept = table[table["scored"].astype(bool)]
    words = kept["term"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(words)
    toxic, clean = (kept[c].to_numpy(dtype=float)[order] for c in ("toxic", "clean"))
    sums = table[["toxic", "clean"]].sum()
    scores = word_scores(toxic, clean, max(1.0, float(sums["toxic"])), max(1.0, float(sums["clean"])))
    return _calibrated(docs, labels, words[order], scores)


def _calibrated(docs: DataFrame, labels: DataFrame, words: np.ndarray, scores: np.ndarray) -> ToxicityModel:
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((words, scores))

    @F.pandas_udf("size long, sums array<double>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        terms = [word_terms(text) for text in texts]
        return pd.DataFrame({"size": [len(t) for t in terms],
                             "sums": [[s[2] for s in text_segments(t, *shared.value)] for t in terms]})

    known = (labelled(docs.filter(_calibrates()), labels).select("toxic", scan("text").alias("s"))
             .select("toxic", "s.*").filter("size > 0").persist())
    try:
        # The best segments of harmless texts follow an extreme-value distribution; this is its likeliest density.
        best = F.coalesce(F.array_max("sums"), F.lit(0.0))
        harmless = known.filter("not toxic").agg(F.log(F.count("*") / F.sum(F.col("size") * F.exp(-best)))).first()[0]
        density = 0.0 if harmless is None else harmless
        above = F.transform("sums", lambda s: F.least(s - F.lit(density) - F.log("size"), F.lit(MOST)))
        evidence = F.least(F.aggregate(above, F.lit(0.0), lambda total, x: total + F.log1p(F.exp(x))), F.lit(MOST))
        curve = (known.groupBy(F.floor(evidence * STEPS).alias("step"))
                 .agg(F.avg(evidence).alias("evidence"), F.count_if("toxic").alias("toxic"), F.count("*").alias("n"))
                 .toPandas().sort_values("step"))
    finally:
        known.unpersist()
    return ToxicityModel(words, scores, density, *fit_curve(*(curve[c].to_numpy(dtype=float) for c in ("evidence", "toxic", "n"))))


def judge_text(model: ToxicityModel, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
    """The score of a whole text, and its toxic passages: start and end in code points, and evidence."""
    terms = word_terms(text)
    segments = text_segments(terms, model.words, model.scores)
    evidence = text_evidence(model.density, len(terms), np.array([s[2] for s in segments]))
    score = float(np.interp(min(evidence.sum(), MOST), model.evidence, model.probability))
    # A passage counts if harmless texts have one like it less than once in twenty.
    strong = [(start, end, float(e)) for (start, end, _), e in zip(segments, evidence) if e > 3]
    if not strong:
        return score, []
    spans = [match.span() for match in _WORD.finditer(text)]
    return score, [(spans[start][0], spans[end - 1][1], e) for start, end, e in strong]


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every document: ``doc_id``, ``score``, ``predicted`` and ``passages``.

    ``score`` is the probability that the document is labelled toxic,
    ``predicted`` is 1 from ``TOXIC_FROM`` on, and ``passages`` has the
    ``start``, ``end`` (code points) and ``evidence`` of each toxic passage.  A
    null or blank text has no passages and the lowest score.  Rows that repeat an
    id, or have none, are scored one by one; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("score double, passages array<struct<start:int, end:int, evidence:double>>")
    def judge(texts: pd.Series) -> pd.DataFrame:
        found = [judge_text(shared.value, text) for text in texts]
        return pd.DataFrame({"score": [f[0] for f in found],
                             "passages": [[{"start": a, "end": b, "evidence": e} for a, b, e in f[1]] for f in found]})

    return (docs.select("doc_id", judge("text").alias("t"))
            .select("doc_id", "t.score", (F.col("t.score") >= TOXIC_FROM).cast("int").alias("predicted"), "t.passages"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of the ``documents`` table under ``root``.

    One document in four, drawn by its id, is held out of the learning.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit_toxicity(docs.filter(~held_out), spark.read.parquet(f"{root}/labels.parquet").filter(~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted", "passages")
