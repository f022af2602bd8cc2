"""Clusters of vectors against a plain version with Python's integers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from tradewind.llm import clustering

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain_clusters(rows, clusters, rounds, width):
    whole = [(i, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v, _ in rows
             if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    key = lambda row: (hashlib.sha256(f"2:{'' if row[0] is None else row[0]}".encode()).hexdigest(), row[1])
    centroids = [v for _, v in sorted(whole, key=key)[:clusters]]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: min((distance(v, c), i) for i, c in enumerate(centroids))
    for _ in range(rounds):
        groups = {}
        for _, v in whole:
            groups.setdefault(nearest(v)[1], []).append(v)
        for i, group in groups.items():
            centroids[i] = [sum(column) // len(group) for column in zip(*group)]
    found = [(i, *nearest(v)[::-1]) for i, v in whole]
    inertia = lambda c: sum(d for _, at, d in found if c in (at, None))
    return sorted((str(i), c, d, inertia(c), inertia(None), centroids[c]) for i, c, d in found)


@pytest.mark.parametrize("width", [3, 24])
def test_clusters_equal_plain_integers(spark, width):
    rng = random.Random(width)
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(6)]
    rows = [(i, [x + rng.gauss(0, 0.4) for x in rng.choice(centres)], "x") for i in range(300)]
    rows += [(400, [0.5] * width, "x")] * 40 + [(401, None, "x"), (402, [0.1] * (width + 1), "x"), (403, [], "x"),
             (404, [None] * width, "x"), (405, [math.nan] * width, "x"), (406, [math.inf] * width, "x"),
             (None, [-0.5] * width, "x"), (407, [3000.0] * width, "x")]
    got = clustering.cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), clusters=9, rounds=3, width=width).collect()
    assert sorted((str(r[0]), *r[1:]) for r in got) == plain_clusters(rows, 9, 3, width)


def test_bounds_rule_out_most_centroids():
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(500, 40)) * np.linspace(300, 1, 40)).astype(np.int64)
    _, axes = np.linalg.eigh(np.cov(vectors.T))
    rotation = clustering.Rotation(vectors.mean(axis=0), axes[:, ::-1])
    best, distance = clustering.nearest(vectors, *rotation.project(vectors.astype(float)), vectors[:50], rotation)
    every = ((vectors[:, None] - vectors[None, :50]) ** 2).sum(axis=2)
    assert (best == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_few_or_no_vectors(spark):
    docs = spark.createDataFrame([(1, [1.0, 2.0], "x"), (1, [1.0, 2.0], "x")], SCHEMA)
    got = clustering.cluster_vectors(docs, width=2).collect()
    assert [(r.vec_id, r.cluster, r.distance, r.inertia, r.centroid) for r in got] == [(1, 0, 0, 0, [256, 512])] * 2
    empty = clustering.cluster_vectors(docs.limit(0), width=2)
    assert empty.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"] and empty.count() == 0
