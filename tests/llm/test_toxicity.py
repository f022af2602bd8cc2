"""Toxic passages: segment search against brute force, and scores of held-out text.

All texts are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np

from tradewind.llm import toxicity

SCHEMA = "doc_id long, text string, score string"


def brute_segments(scores, start=0):
    """The best segment (the shortest one of those), then the same to its left and right."""
    spans = [(sum(scores[i:j]), i - j, -i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)]
    if not spans or max(spans)[0] <= 0:
        return []
    total, _, i, j = max(spans)
    i = -i
    return brute_segments(scores[:i], start) + [(start + i, start + j, total)] + brute_segments(scores[j:], start + j)


def test_segments_equal_brute_force():
    rng = random.Random(4)
    for _ in range(400):
        # Distinct powers of two have no equal sums, so the segments are unique.
        sizes = rng.sample(range(20), rng.randrange(12))
        scores = [rng.choice([-1, 1]) * 2.0**n for n in sizes]
        assert toxicity.best_segments(np.array(scores)) == brute_segments(scores)


def test_scores_of_held_out_text(spark):
    rng = random.Random(2)
    def text(toxic, size=60):
        found = [f"w{rng.randrange(400)}" for _ in range(size)]
        for place in rng.sample(range(size), 4 * toxic):
            found[place] = rng.choice(["Grumpf,", "snark!", "blorg"])
        return " ".join(found)
    rows = [(i, text(i % 5 == 0), "x") for i in range(600)] + [(i, text(False, 4000), "x") for i in range(600, 640)]
    odd = [(900, None, "x"), (901, " \n", "x"), (None, text(True), "x"), (0, text(False), "x"), (902, text(True) + " x" * 50_000, "x")]
    labels = spark.createDataFrame([(i, int(i % 5 == 0 and i < 600)) for i in range(640) if i % 3] + [(900, 1), (None, 1), (3, None)], "doc_id long, toxic int")
    docs = spark.createDataFrame(rows + odd, SCHEMA)
    model = toxicity.fit_toxicity(docs, labels)
    got = toxicity.score_toxicity(docs, model).collect()
    assert len(got) == len(rows) + len(odd) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got)
    for r, (doc_id, text, _) in zip(sorted(got[:640], key=lambda r: r.doc_id), rows):
        assert r.predicted == (doc_id % 5 == 0 and doc_id < 600), r
        assert bool(r.passages) == bool(r.predicted)
        assert all(text[p.start:p.end].strip(",!").lower() in ("grumpf", "snark", "blorg") or " " in text[p.start:p.end] for p in r.passages)
    last = {r.doc_id: r for r in got[640:]}
    assert last[900].passages == last[901].passages == [] and last[900].score == last[901].score == min(r.score for r in got)
    assert last[None].predicted == 1 and last[0].predicted == 0


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some words", "x")], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    assert [tuple(r) for r in toxicity.score_toxicity(docs, model).collect()] == [(1, 0.0, 0, [])]
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0
