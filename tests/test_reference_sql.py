"""Each job with reference SQL returns the same multiset of rows as DuckDB running that SQL."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from tallyforge import jobs
from tallyforge.sql import load_reference_sql

SQL = load_reference_sql()


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return int(v) if v == int(v) else float(v)
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_dir, which, name):
    folder = f"{data_dir}/{which}"
    cols, want = _duckdb_rows(folder, SQL[name])
    df = getattr(jobs, name)(spark, folder)
    assert df.columns == cols
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    assert Counter(got) == Counter(want)
