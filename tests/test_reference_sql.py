"""Queries with reference SQL give the same rows as DuckDB running that SQL."""

import datetime as dt
import math
import os

import duckdb
import pytest

from orderstar.plans import queries as Q
from orderstar.plans.reference_sql import BY_QUERY

TABLES = ["east_orders", "west_orders", "south_orders", "central_orders", "order_returns",
          "region_managers", "order_batches"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.date()
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(small_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(small_dir, t)}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_query_matches_reference_sql(spark, small_dir, duck, name):
    df = getattr(Q, name)(spark, small_dir)
    rel = duck.sql(BY_QUERY[name])
    assert rel.columns == df.columns
    assert _rows(df.collect()) == _rows(rel.fetchall())
