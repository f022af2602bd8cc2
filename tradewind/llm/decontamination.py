"""Find test items that leaked into training documents.

An inverted index of the test items scores every passage of every document with
BM25, given as a share of what the item itself would score.  Items of like
length stand in blocks; the largest share that each term has in a block tells
which blocks a passage cannot reach the threshold in.  Within the others, the
search skips from one item that can reach it to the next (WAND).  An item found
this way counts as leaked if the document also repeats its question and answer:
their words must recur in the same order, of which a changed word breaks only one.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, functions as F

from tradewind.llm.words import hash_words
from tradewind.session import ship_package

K1, B = 1.2, 0.75
#: Share of an item's own score that a passage must reach to be compared: two rare words of a short
#: item can hold a third of its score.
THRESHOLD = 0.6
#: Share of the words of the question, and of the answer, that the document must repeat in order.
OVERLAP = 0.8
#: The same for a question or answer that stands in a passage with ``OVERLAP`` of the whole item:
#: one changed word is a large share of a short answer.
PART_OVERLAP = 0.5
#: Items in one index; more items are searched for in further passes over the documents.
ITEMS_PER_INDEX = 4096
BLOCKS = 64
_PUNCTUATION = string.punctuation.encode()
_SPACED = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))
#: A text has words if it has a character other than ASCII punctuation and white space.
HAS_WORDS = r"[^\p{Punct}\s]"
#: Letters of scripts that are written without spaces: Thai to Myanmar, Khmer, kana and Chinese characters.
_UNSPACED = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff])")
_MARKS = re.compile("[\xa0\xa1\xab\xbb\xbf\u060c\u061b\u061f\u06d4\u0964\u0965\u2000-\u206f\u3000-\u303f\uff00-\uff0f\uff1a-\uff20]+")
_SENTENCE_ENDS = (". ", "? ", "! ", ".\n", "?\n", "!\n", "\u3002", "\uff1f", "\uff01", "\u0964", "\u061f", "\u06d4")


def terms(text: str | None) -> np.ndarray:
    """Hashes of a text's lower-cased words in order; punctuation separates words.

    Each letter of a script without spaces is a word.
    """
    text = text or ""
    if not text.isascii():
        text = _UNSPACED.sub(r" \1 ", _MARKS.sub(" ", text.lower()))
    return hash_words(text.encode().lower().translate(_SPACED).split())


def question_and_answer(text: str) -> tuple[str, str]:
    """Split an item before its last sentence; a single sentence is both."""
    body = text.rstrip()
    cut = max(body.rfind(mark, 0, max(0, len(body) - 1)) for mark in _SENTENCE_ENDS) + 1
    return (body[:cut], body[cut:]) if cut else (body, body)


def aligned(part: np.ndarray, words: np.ndarray) -> tuple[float, int]:
    """The largest share of a part's words that follow each other in order in a stretch of a document.

    Stretches are twice as long as the part and overlap.  Also returns where the
    best one starts.  A part without words is in every document.
    """
    size = len(part)
    if not size:
        return 1.0, 0
    places: dict[int, int] = {}
    for i, word in enumerate(part.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    hits = np.flatnonzero(np.isin(words, part))
    masks = [places[word] for word in words[hits].tolist()]
    starts = np.arange(0, len(words), max(1, size // 2))
    first, last = np.searchsorted(hits, starts), np.searchsorted(hits, starts + 2 * size)
    best, at, full = 0, 0, (1 << size) - 1
    for i in np.argsort(first - last, kind="stable"):
        if best == size or last[i] - first[i] <= best:
            break
        # Longest common subsequence, one bit for each word of the part.
        row = full
        for mask in masks[first[i]:last[i]]:
            row = ((row + (row & mask)) | (row & ~mask)) & full
        if (common := size - row.bit_count()) > best:
            best, at = common, int(starts[i])
    return best / size, at


class ItemIndex:
    """Postings of test items by term, and the largest share of each term in each block of items."""

    def __init__(self, ids: list[int], texts: list[str]) -> None:
        ranked = sorted(range(len(ids)), key=lambda i: len(texts[i]))
        self.ids, texts = [ids[i] for i in ranked], [texts[i] for i in ranked]
        words = [terms(text) for text in texts]
        self.words = words
        self.parts = [[terms(part) for part in question_and_answer(text)] for text in texts]
        lengths = np.array([len(w) for w in words], dtype=float)
        usual = max(1.0, lengths.sum() / max(1, len(lengths)))
        self.span = int(lengths.max(initial=1))
        pairs = [np.unique(w, return_counts=True) for w in words]
        term = np.concatenate([np.zeros(0, dtype=np.uint64), *(p[0] for p in pairs)])
        count = np.concatenate([np.zeros(0), *(p[1] for p in pairs)])
        item = np.repeat(np.arange(len(pairs)), [len(p[0]) for p in pairs])
        self.terms, which, held = np.unique(term, return_inverse=True, return_counts=True)
        rarity = np.log(1 + (len(ids) - held + 0.5) / (held + 0.5))[which]
        score = rarity * count * (K1 + 1) / (count + K1 * (1 - B + B * lengths[item] / usual))
        share = score / np.bincount(item, score, minlength=len(ids))[item] if len(item) else score
        order = np.lexsort((item, which))
        ends = np.cumsum(held)
        self.items = [item[order[e - n:e]].tolist() for e, n in zip(ends, held)]
        self.shares = [share[order[e - n:e]].tolist() for e, n in zip(ends, held)]
        self.block_items = max(1, -(-len(ids) // BLOCKS))
        self.most = np.zeros((len(self.terms) + 1, BLOCKS), dtype=np.float32)
        np.maximum.at(self.most, (which, item // self.block_items), share)

    def search(self, found: np.ndarray, block: int, threshold: float) -> list[tuple[int, float]]:
        """All items of a block to whose own score the distinct terms ``found`` add up to a share of ``threshold``."""
        first, last = block * self.block_items, (block + 1) * self.block_items
        most = self.most[found, block].tolist()
        at = {t: (bisect_left(self.items[t], first), bound) for t, bound in zip(found.tolist(), most) if bound}
        hits = []
        while True:
            heads = sorted((self.items[t][i], bound, t) for t, (i, bound) in at.items()
                           if i < len(self.items[t]) and self.items[t][i] < last)
            reach, pivot = 0.0, None
            for item, bound, _ in heads:
                reach += bound
                if reach >= threshold:
                    pivot = item
                    break
            if pivot is None:
                return hits
            share = 0.0
            for _, bound, t in heads:
                i = bisect_left(self.items[t], pivot, at[t][0])
                if i < len(self.items[t]) and self.items[t][i] == pivot:
                    share += self.shares[t][i]
                    i += 1
                at[t] = (i, bound)
            if share >= threshold:
                hits.append((pivot, share))

    def leaks(self, text: str | None, threshold: float, overlap: float) -> list[tuple[int, float, float, float]]:
        """Items that a whole text leaks: id, share of the item's score, and question and answer overlap."""
        words = terms(text)
        if not len(words) or not len(self.terms):
            return []
        place = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        place = np.where(self.terms[place] == words, place, len(self.terms))
        # A passage is two stretches as long as the longest item, so that each item lies whole in one.
        starts = np.arange(0, len(words), self.span)
        reach = np.concatenate([
            np.add.reduceat(self.most[place[i:i + 256 * self.span]], starts[:-(-len(place[i:i + 256 * self.span]) // self.span)])
            for i in range(0, len(words), 256 * self.span)])
        reach[:-1] += reach[1:]
        best: dict[int, float] = {}
        for i in np.flatnonzero(reach.max(axis=1) >= threshold - 0.001):
            found = np.unique(place[starts[i]:starts[i] + 2 * self.span])
            found = found[found < len(self.terms)]
            for block in np.flatnonzero(self.most[found].sum(axis=0) >= threshold - 0.001):
                for item, share in self.search(found, block, threshold):
                    best[item] = max(share, best.get(item, 0.0))
        if not best:
            return []
        leaked = []
        for item, share in sorted(best.items()):
            if repeated := self.repeated(item, words, overlap):
                leaked.append((self.ids[item], min(share, 1.0), *repeated))
        return leaked

    def repeated(self, item: int, words: np.ndarray, overlap: float) -> tuple[float, float] | None:
        """Question and answer overlap, if a document repeats both, be it apart or in one passage."""
        question, answer = (aligned(part, words)[0] for part in self.parts[item])
        if min(question, answer) >= overlap:
            return question, answer
        whole, start = aligned(self.words[item], words)
        if whole < overlap:
            return None
        passage = words[start:start + 2 * len(self.words[item])]
        question, answer = (aligned(part, passage)[0] for part in self.parts[item])
        return (question, answer) if min(question, answer) >= min(overlap, PART_OVERLAP) else None


def item_indexes(items: DataFrame) -> Iterator[Broadcast[ItemIndex]]:
    """Broadcast indexes of ``ITEMS_PER_INDEX`` items each; one without items if there are none."""
    spark = items.sparkSession
    ship_package(spark)
    items = items.select("item_id", "text").filter(F.col("text").rlike(HAS_WORDS))
    passes = max(1, -(-items.count() // ITEMS_PER_INDEX))
    for number in range(passes):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).orderBy("item_id", "text").toPandas()
        yield spark.sparkContext.broadcast(ItemIndex(part["item_id"].tolist(), part["text"].tolist()))


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD, overlap: float = OVERLAP) -> DataFrame:
    """Find the test items that documents repeat.

    ``items`` has ``item_id`` and ``text``.  Returns a row for each document and
    item: ``doc_id``, ``item_id``, ``share`` (BM25 score of the best passage as
    a share of the item's own), ``question_overlap`` and ``answer_overlap``.

    Items without words, and null or blank texts, match nothing.  Rows that
    repeat a document or an item are reported one by one.  Only
    ``ITEMS_PER_INDEX`` items are in memory at a time.
    """
    found = None
    for index in item_indexes(items):
        def search(batches: Iterator[pd.DataFrame], index=index) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = [(doc_id, *leak) for doc_id, text in zip(batch["doc_id"], batch["text"])
                        for leak in index.value.leaks(text, threshold, overlap)]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "share", "question_overlap", "answer_overlap"])

        leaks = docs.select("doc_id", "text").mapInPandas(
            search, "doc_id long, item_id long, share double, question_overlap double, answer_overlap double")
        found = leaks if found is None else found.union(leaks)
    return found


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that leak no test item, with all their columns.

    Each row is judged by its own text, whatever its id.
    """
    for index in item_indexes(items):
        clean = F.pandas_udf(lambda texts, index=index: texts.map(
            lambda text: not index.value.leaks(text, THRESHOLD, OVERLAP)).astype(bool), "boolean")
        docs = docs.filter(clean("text"))
    return docs


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Items of the ``benchmark`` table under ``root`` that its ``documents`` repeat."""
    return find_leaks(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
