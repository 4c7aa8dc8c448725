"""Plan checks: no Python UDF, no cartesian product, pruned and pushed-down scans."""

import pytest

from faena.plans import analytics, reports
from faena.plans.snapshot import Export

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def ex(spark, data_dir):
    return Export(spark, f"{data_dir}/sf0.001")


@pytest.mark.parametrize("build", [
    reports.issue_register, reports.phase_matrix, reports.blocker_report,
    reports.monthly_workload, reports.blocker_comments,
    analytics.comment_thread_stats, analytics.blocked_hours_by_blocker, analytics.dangling_links,
])
def test_no_python_or_cartesian(ex, build):
    text = plan_text(build(ex))
    for op in FORBIDDEN:
        assert op not in text, op


def test_comment_scan_is_pruned(ex):
    text = ex.comments.select("CLAVE", "created")._jdf.queryExecution().executedPlan().toString()
    assert "visibility" not in text


def test_scope_filter_pushed_to_projects_scan(ex):
    text = plan_text(ex.scope)
    assert "PushedFilters" in text and "project_category" in text
