"""Jobs against their DuckDB statements on the small and the odd exports."""

import datetime
import decimal
import math

import duckdb
import pytest

from faena import jobs
from faena.oracles import oracle_queries

TABLES = ("projects", "field_catalog", "issue_pages", "issue_comments", "issue_changes")
JOB_NAMES = {"render_cells": "render_cells_of_workload"}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def _has_job(name):
    return hasattr(jobs, JOB_NAMES.get(name, name))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(n for n in oracle_queries() if _has_job(n)))
def test_matches_duckdb_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    expected = _rows(con.sql(oracle_queries()[name]).fetchall())
    job = getattr(jobs, JOB_NAMES.get(name, name))
    got = _rows(job(spark, root).collect())
    assert got == expected
