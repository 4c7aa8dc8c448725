"""Approximate answers within their stated bounds, field selection against Python's
json module, and the publish/read round trip of a report."""

import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from faena import config, jobs
from faena.plans import analytics, reports
from faena.plans.snapshot import Export


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def ex(spark, data_dir, request):
    return Export(spark, f"{data_dir}/{request.param}")


def test_distinct_commenters_within_five_percent(ex):
    approx = {r.SOLUCION: (r.commenters, r.comments) for r in analytics.approx_distinct_commenters(ex).collect()}
    exact = ex.comments.filter(F.col("author").isNotNull()).groupBy(
        F.substring_index("CLAVE", "-", 1).alias("p")
    ).agg(F.count_distinct("author").alias("d"), F.count(F.lit(1)).alias("n")).collect()
    assert set(approx) == {r.p for r in exact}
    for r in exact:
        est, n = approx[r.p]
        assert n == r.n
        assert abs(est - r.d) <= 0.05 * r.d


def test_blocker_age_quantiles_within_rank_bounds(ex):
    pairs = reports.blocker_report(ex).filter(F.col("CLAVE_BLOQUEO").isNotNull()).groupBy(
        "SOLUCION", "CLAVE", "CLAVE_BLOQUEO"
    ).agg(F.max("DIAS").alias("d"))
    values = {}
    for r in pairs.collect():
        values.setdefault(r.SOLUCION, []).append(r.d)
    got = {r.SOLUCION: r for r in analytics.approx_blocker_age_quantiles(ex).collect()}
    assert set(got) == set(values)
    for p, vals in values.items():
        vals = sorted(vals)
        n = len(vals)
        assert got[p].pairs == n
        for q, v in ((0.5, got[p].p50), (0.9, got[p].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= max(0.01 * n, 1)


def test_top_commented_issues_bounds(ex):
    phi = 0.01
    got = {r.CLAVE: r.share for r in analytics.approx_top_commented_issues(ex, phi).collect()}
    counts = {r.CLAVE: r.n for r in ex.comments.groupBy("CLAVE").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    for k, n in counts.items():
        share = n / total
        if share >= phi:
            assert k in got and abs(got[k] - share) <= 0.1 * share
        if share < 0.9 * phi:
            assert k not in got


def test_select_fields_against_json_module(spark, data_dir):
    root = f"{data_dir}/odd"
    got = {r.issue_pos: r.fields_kept for r in jobs.select_fields(spark, root).collect()}
    for r in jobs.read_issue_pages(spark, root).collect():
        bag = json.loads(r.fields) if r.fields else {}
        expected = {k: v for k, v in bag.items() if k in config.REQUESTED_FIELDS}
        kept = got[r.issue_pos] or {}
        assert set(kept) == set(expected)
        for k, v in expected.items():
            assert json.loads(kept[k]) == v
