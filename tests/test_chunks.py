"""Chunked windows give the same results as whole-series windows, across chunk edges."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same
from tradewind.operators import chunks
from tradewind.plans import prices, trading

CASES = [
    (prices.row_index, prices.ROW_INDEX_SQL),
    (prices.prepare_price_splits, prices.PREPARED_ROWS_SQL),
    (prices.rolling_mean_close, prices.ROLLING_MEAN_SQL),
    (prices.backfill_close, prices.BACKFILL_SQL),
    (prices.smoothed_close, prices.SMOOTHED_SQL),
    (prices.last_known_close, prices.LAST_KNOWN_CLOSE_SQL),
    (prices.sequence_windows, prices.SEQUENCE_WINDOWS_SQL),
    (prices.trailing_mean_forecast_eval, prices.TRAILING_MEAN_EVAL_SQL),
    (trading.state_vectors, trading.STATE_VECTORS_SQL),
]


@pytest.mark.parametrize("size", [61, 97])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_small_chunks_match_sql(spark, root, duck, monkeypatch, job, sql, size):
    monkeypatch.setattr(chunks, "CHUNK_ROWS", size)
    assert_same(job(spark, root), duck, sql)
