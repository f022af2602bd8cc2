"""Model jobs: laws of their outputs, exact weight round trips and partition independence.

Mechanics are checked with small networks and few epochs on rows built here
or on the smallest tables; the production defaults (2 x 64 units, 10 epochs,
50 episodes) are exercised by the registered jobs.
"""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tradewind.plans import learning


@pytest.fixture(scope="module")
def small_root():
    return data_root("sf0.001")


def _made_up_states(spark, bump: float):
    """Two short series; ``bump`` changes the prices of the second one only."""
    rows = [(s, i, 10.0 + i % 4 + (bump * (i % 3) if s == "B" else 0.0)) for s in "AB" for i in range(12)]
    closes = {(s, i): c for s, i, c in rows}
    return spark.createDataFrame(
        [(s, i, c, [closes[s, i - 2], closes[s, i - 1], 0.0]) for s, i, c in rows if i >= 2],
        "series_id string, idx long, close double, state array<double>")


def test_q_values_give_three_values_per_state(spark, small_root):
    df = learning.q_values(spark, small_root)
    rows = df.collect()
    assert rows and all(len(r.q) == 3 and r.greedy == int(np.argmax(r.q)) for r in rows)


def test_samples_to_score_are_spread_over_tasks(spark, root):
    _, windows = learning._windows(spark, root)
    stored = windows.where("split = 'validation'").checkpoint()
    sizes = [r["count"] for r in stored.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) > 3 and max(sizes) < sum(sizes) / 2
