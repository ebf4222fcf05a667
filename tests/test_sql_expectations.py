"""Each job with a SQL expectation returns the same rows as DuckDB running that SQL."""

import datetime as dt
import math

import duckdb
import pytest

from rostersync import jobs, oracles
from rostersync.schemas import TABLES

UTC = dt.timezone.utc


def _norm(v):
    if isinstance(v, dt.datetime):
        v = v if v.tzinfo else v.replace(tzinfo=UTC)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 9))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def duck(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(oracles.all_sql()))
def test_job_matches_sql(spark, data_dir, dataset, name):
    root = f"{data_dir}/{dataset}"
    got = getattr(jobs, name)(spark, root)
    want = duck(root, oracles.all_sql()[name])
    assert _rows(got.collect()) == _rows(want)
