"""The SQL-checked jobs also agree with their SQL on tables with nulls, repeats and repeated keys."""

from __future__ import annotations

import os

import duckdb
import pytest

from tests.conftest import RAW_TABLES, assert_same, data_root
from tests.test_feed import CASES as FEED_CASES
from tests.test_jobs_vs_sql import CASES


@pytest.fixture(scope="module")
def odd_root():
    return data_root("odd")


@pytest.fixture(scope="module")
def odd_duck(odd_root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"create view {name} as select * from read_parquet('{os.path.join(odd_root, name)}.parquet')")
    yield con
    con.close()


ALL = CASES + FEED_CASES


@pytest.mark.parametrize("job,sql", ALL, ids=[c[0].__name__ for c in ALL])
def test_job_matches_sql_on_odd_tables(spark, odd_root, odd_duck, job, sql):
    assert_same(job(spark, odd_root), odd_duck, sql)
