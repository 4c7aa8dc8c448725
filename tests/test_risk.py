"""The blocking-risk model: it must beat chance on held-out issues."""

from pyspark.sql import functions as F

from faena.plans import risk
from faena.plans.snapshot import Export


def test_holdout_auc_beats_chance(spark, data_dir):
    ex = Export(spark, f"{data_dir}/sf0.01")
    model, features = risk.fit(ex)
    assert model.holdout_rows > 0
    assert model.holdout_auc is not None and model.holdout_auc > 0.55
    held = features.filter(F.col("held_out")).count()
    assert held == model.holdout_rows


def test_scores_only_open_tasks(spark, data_dir):
    ex = Export(spark, f"{data_dir}/sf0.001")
    scored = risk.blocked_risk(ex)
    groups = {r.ESTADO_AGRUPADO for r in scored.select("ESTADO_AGRUPADO").distinct().collect()}
    assert groups <= {"BACKLOG", "EN_CURSO"}
    bad = scored.filter((F.col("blocked_probability") < 0) | (F.col("blocked_probability") > 1)).count()
    assert bad == 0


def test_export_without_issues_gives_no_rows(spark, data_dir):
    ex = Export(spark, f"{data_dir}/sf0.001")
    ex.pages = ex.pages.limit(0)
    scored = risk.blocked_risk(ex)
    assert scored.count() == 0 and "blocked_probability" in scored.columns
