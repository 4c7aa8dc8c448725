"""Laws the reports must keep on the small exports."""

import pytest
from pyspark.sql import functions as F

from faena import config
from faena.plans import analytics, reports
from faena.plans.snapshot import Export


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def ex(spark, data_dir, request):
    return Export(spark, f"{data_dir}/{request.param}", config.ReportConfig())


def test_prorated_estimate_is_conserved(ex):
    shares = reports.task_month_shares(ex)
    per_task = shares.groupBy("issue_pos").agg(
        F.sum("HBS_ESTIMADAS_PRORR").alias("est"), F.sum("DIAS_EN_MES").alias("days")
    )
    windows = reports.task_windows(ex)
    bad = windows.join(per_task, "issue_pos").filter(
        (F.abs(F.col("est") - F.col("HBS_ESTIMADAS")) > 1e-9) | (F.col("days") != F.col("DIAS_TOTALES"))
    )
    assert bad.count() == 0
    assert windows.count() == per_task.count()


def test_null_centre_variant_adds_rows_only(ex):
    base = reports.monthly_workload(ex)
    keep = reports.monthly_workload(ex, keep_null_centre=True).filter(F.col("CENTRO").isNotNull())
    assert base.exceptAll(keep).count() == 0 and keep.exceptAll(base).count() == 0


def test_project_totals_ignore_centre(ex):
    from faena.operators import proration
    from faena.schemas import HBS_MEASURES

    by_project = analytics.workload_by_project_month(ex)
    windows = proration.task_windows(ex.scoped, ex.cfg.as_of, keep_null_centre=True)
    direct = proration.workload_by_month(proration.month_shares(windows), keys=("SOLUCION", "MES"))
    joined = by_project.alias("a").join(direct.alias("b"), ["SOLUCION", "MES"], "full")
    worst = joined.select(F.greatest(*[F.abs(F.col(f"a.{m}") - F.col(f"b.{m}")) for m in HBS_MEASURES]).alias("d"))
    assert worst.filter(F.col("d").isNull() | (F.col("d") > 1e-6)).count() == 0


def test_closed_hours_reconcile(ex):
    rec = analytics.closed_hours_reconciliation(ex)
    assert rec.filter(F.abs("difference") > 1e-6).count() == 0


def test_same_result_under_any_partitioning(spark, ex):
    hbs = reports.monthly_workload(ex)
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        one = reports.monthly_workload(Export(spark, ex.root, ex.cfg))
        diff = one.select("ID", "MES", F.round("TOTAL_HBS_RESTANTES", 6).alias("t")).exceptAll(
            hbs.select("ID", "MES", F.round("TOTAL_HBS_RESTANTES", 6).alias("t"))
        )
        assert diff.count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
