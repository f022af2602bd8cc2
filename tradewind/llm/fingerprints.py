"""Document fingerprints from the mid-frequency terms of a corpus (I-Match).

The lexicon is the terms found in a middling share of all documents: neither
the ubiquitous ones nor the rare ones.  Several random subsets of it are drawn;
a fingerprint holds, for each subset, a hash of the sorted distinct terms that
the document shares with it.  An edit changes the hashes of those subsets only
that hold a changed term, so the share of equal hashes tells how alike two
documents are.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F, types as T

from tradewind.llm.words import hash_words, mix, split_words
from tradewind.session import ship_package

#: Slots whose counts rule out rare terms.
SLOTS = 2**18
#: The lexicon's band: smallest and largest share of documents that hold a term.
BAND = (0.002, 0.3)
#: Share of the lexicon in each subset, from sparse to dense: long texts have a
#: few terms in the sparse ones, short texts in the dense ones.
DENSITIES = 0.5 ** np.linspace(11, 1, 48)
#: Subsets that a comparison looks at: the sparsest that either text has terms of.
COMPARED = 16
_DIGITS = 6
_EMPTY = "0" * _DIGITS


def text_terms(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of a text's words."""
    return np.unique(hash_words(split_words(text)))


class Lexicons(NamedTuple):
    """Sorted terms, and for each a bit per random subset that holds it."""

    terms: np.ndarray
    subsets: np.ndarray


def _term_counts(docs: DataFrame, frequent: Broadcast[np.ndarray]) -> DataFrame:
    """In how many documents each term of the frequent slots occurs."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.concatenate([np.zeros(0, dtype=np.uint64), *map(text_terms, batch["text"])])
            terms, counts = np.unique(found[frequent.value[found % np.uint64(SLOTS)]], return_counts=True)
            yield pd.DataFrame({"term": terms.view(np.int64), "n": counts})

    return docs.select("text").mapInPandas(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))


def _frequent_slots(docs: DataFrame, least: float) -> np.ndarray:
    """Whether each slot's terms together occur in ``least`` documents or more."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(SLOTS, dtype=np.int64)
        for batch in batches:
            found = [np.zeros(0, dtype=np.uint64), *map(text_terms, batch["text"])]
            total += np.bincount((np.concatenate(found) % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
        slots = np.flatnonzero(total)
        yield pd.DataFrame({"slot": slots, "n": total[slots]})

    counted = docs.select("text").mapInPandas(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    frequent = np.zeros(SLOTS, dtype=bool)
    frequent[counted.filter(F.col("n") >= least).select("slot").toPandas()["slot"]] = True
    return frequent


def fit_lexicons(docs: DataFrame, band: tuple[float, float] = BAND) -> Lexicons:
    """Draw the random subsets from the terms found in a middling share of all documents.

    Rare terms are most of a vocabulary.  Counts of slots rule out nearly all of
    them first, so only the others are counted one by one.  At most
    ``1 / band[0]`` times as many terms are kept as a document has on average.
    """
    ship_package(docs.sparkSession)
    documents = docs.count()
    least = max(1.0, band[0] * documents)
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent_slots(docs, least))
    kept = _term_counts(docs, frequent).filter((F.col("n") >= least) & (F.col("n") <= band[1] * documents)).toPandas()
    terms = np.sort(kept["term"].to_numpy(dtype=np.int64).view(np.uint64))
    subsets = np.zeros(len(terms), dtype=np.uint64)
    for subset, density in enumerate(DENSITIES):
        drawn = mix(terms + np.uint64(subset + 1)) < np.uint64(density * 2**64)
        subsets |= drawn.astype(np.uint64) << np.uint64(subset)
    return Lexicons(terms, subsets)


def fingerprint(text: str | None, lexicons: Lexicons) -> str:
    """Six hex digits for each subset, zeros where the text has none of its terms.

    A text that shares no term with any subset is hashed as a whole instead, so
    that short unusual texts are not all alike.
    """
    terms = text_terms(text)
    place = np.searchsorted(lexicons.terms, terms)
    known = place < len(lexicons.terms)
    known[known] = lexicons.terms[place[known]] == terms[known]
    terms, bits = terms[known], lexicons.subsets[place[known]]
    if not bits.any():
        return xxhash.xxh64_hexdigest(b" ".join(split_words(text)))[:_DIGITS] * len(DENSITIES)
    parts = []
    for subset in range(len(DENSITIES)):
        shared = terms[bits & np.uint64(1 << subset) != 0]
        parts.append(xxhash.xxh64_hexdigest(shared.tobytes())[:_DIGITS] if len(shared) else _EMPTY)
    return "".join(parts)


def likeness(a: str, b: str) -> float:
    """Share of equal hashes among the sparsest subsets that either text has terms of."""
    pairs = [(a[i:i + _DIGITS], b[i:i + _DIGITS]) for i in range(0, len(a), _DIGITS)]
    pairs = [p for p in pairs if p != (_EMPTY, _EMPTY)][:COMPARED]
    return sum(x == y for x, y in pairs) / len(pairs) if pairs else 1.0


def with_fingerprints(docs: DataFrame, lexicons: Broadcast[Lexicons], text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of a text column as column ``name``.

    A null text counts as empty.  Equal texts have equal fingerprints, whatever
    else their rows hold.
    """
    @F.pandas_udf("string")
    def of_text(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, lexicons.value) for text in texts], dtype=object)

    ship_package(docs.sparkSession)
    return docs.withColumn(name, of_text(text))


@F.pandas_udf(T.DoubleType())
def likeness_of(a: pd.Series, b: pd.Series) -> pd.Series:
    """How alike the texts of two fingerprint columns are, 0 to 1."""
    return pd.Series([likeness(x, y) for x, y in zip(a, b)], dtype=float)
