"""Which open tasks are likely to become blocked.

A logistic regression learns, from each in-scope task's fields and its link and
comment activity, whether the task is currently blocked (status group
BLOQUEADA). Tasks are split into training and held-out sets by a hash of their
key, so the split is the same on every run and every cluster. The fitted model
scores the open tasks (BACKLOG and EN_CURSO). Features are built with joins
and partial aggregates; training is MLlib's distributed optimisation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faena import config, session
from faena.plans import analytics
from faena.plans.snapshot import Export, today

NUMERIC = (
    "est_hours", "rem_hours", "no_estimate", "no_remaining", "rem_share", "planned_days", "no_dates",
    "age_days", "links", "depends_on", "linked_from", "comments", "commenters", "recent_comments",
    "days_silent", "no_comments", "centres",
)
CATEGORICAL = ("SUBTIPO", "TIPO_SERVICIO", "PRIORIDAD")
HOLDOUT_BUCKETS = 5


def task_features(ex: Export) -> DataFrame:
    """One row per in-scope general task (its last listing) with numeric and categorical features."""
    tasks = analytics.last_listing(ex.scoped.filter(F.col("TIPO") == F.lit(config.TASK_TYPE)).select(
        "CLAVE", "issue_pos", "SOLUCION", "CENTRO", "ESTADO_AGRUPADO", "HBS_ESTIMADAS", "HBS_RESTANTES",
        "DIAS", "CREACION", *CATEGORICAL,
    ))
    edges = ex.all_edges
    out_links = edges.groupBy(F.col("CLAVE_ORIGEN").alias("CLAVE")).agg(
        F.count(F.lit(1)).alias("links"),
        F.count_if(F.col("RELACION") == F.lit(config.BLOCKING_RELATION)).alias("depends_on"),
    )
    in_links = edges.groupBy(F.col("CLAVE_DESTINO").alias("CLAVE")).agg(F.count(F.lit(1)).alias("linked_from"))
    t = today(ex.cfg)
    recent_from = F.date_sub(t, ex.cfg.lookback_days)
    activity = ex.comments.groupBy("CLAVE").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_distinct("author").alias("commenters"),
        F.count_if(F.to_date("created") >= recent_from).alias("recent_comments"),
        F.max("created").alias("_last"),
    )
    f = tasks.join(out_links, "CLAVE", "left").join(in_links, "CLAVE", "left").join(activity, "CLAVE", "left")
    est, rem = F.col("HBS_ESTIMADAS"), F.col("HBS_RESTANTES")
    return f.select(
        "CLAVE", "SOLUCION", "ESTADO_AGRUPADO",
        (F.col("ESTADO_AGRUPADO") == "BLOQUEADA").cast("double").alias("label"),
        F.coalesce(est, F.lit(0.0)).alias("est_hours"),
        F.coalesce(rem, F.lit(0.0)).alias("rem_hours"),
        est.isNull().cast("double").alias("no_estimate"),
        rem.isNull().cast("double").alias("no_remaining"),
        F.when(est > 0, F.coalesce(rem, F.lit(0.0)) / est).otherwise(0.0).alias("rem_share"),
        F.coalesce(F.col("DIAS").cast("double"), F.lit(0.0)).alias("planned_days"),
        F.col("DIAS").isNull().cast("double").alias("no_dates"),
        F.coalesce(F.datediff(t, F.to_date("CREACION")).cast("double"), F.lit(0.0)).alias("age_days"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
          for c in ("links", "depends_on", "linked_from", "comments", "commenters", "recent_comments")],
        F.coalesce(F.datediff(t, F.to_date("_last")).cast("double"), F.lit(0.0)).alias("days_silent"),
        F.col("_last").isNull().cast("double").alias("no_comments"),
        (F.size(F.split(F.coalesce(F.col("CENTRO"), F.lit("")), ", ")) * F.col("CENTRO").isNotNull().cast("int"))
        .cast("double").alias("centres"),
        *[F.coalesce(F.col(c), F.lit("(none)")).alias(c) for c in CATEGORICAL],
        (F.pmod(F.xxhash64("CLAVE"), F.lit(HOLDOUT_BUCKETS)) == 0).alias("held_out"),
    )


def pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL],
                            outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=list(NUMERIC) + [f"{c}_oh" for c in CATEGORICAL], outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=False, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01,
                            elasticNetParam=0.0)
    return Pipeline(stages=[*indexers, encoder, assembler, scaler, lr])


@dataclass
class RiskModel:
    model: PipelineModel | None
    holdout_auc: float | None
    holdout_rows: int


def fit(ex: Export, model_path: str | None = None) -> tuple[RiskModel, DataFrame]:
    """Fit on the training split; evaluate area under ROC on the held-out split.

    The fitted pipeline is saved (by default below the shared checkpoint folder)
    and loaded back: scoring jobs use the saved model, and the loaded copy
    carries no training summary tied to the fitting session. An export without
    tasks to learn from gives no model.
    """
    path = session.scratch_path(ex.spark, "task_features")
    task_features(ex).write.parquet(path)
    features = ex.spark.read.parquet(path)
    training = features.filter(~F.col("held_out"))
    if training.isEmpty():
        return RiskModel(None, None, 0), features
    fitted = pipeline().fit(training)
    model_path = model_path or session.scratch_path(ex.spark, "blocked_risk_model")
    fitted.save(model_path)
    model = PipelineModel.load(model_path)
    held = model.transform(features.filter(F.col("held_out")))
    n = held.count()
    labels = held.agg(F.count_distinct("label")).first()[0] if n else 0
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(held) \
        if labels == 2 else None
    return RiskModel(model, auc, n), features


def blocked_risk(ex: Export) -> DataFrame:
    """Open in-scope tasks scored by their chance of becoming blocked; the chance is null if no task could teach it."""
    risk, features = fit(ex)
    open_tasks = features.filter(F.col("ESTADO_AGRUPADO").isin("BACKLOG", "EN_CURSO"))
    chance = F.lit(None).cast("double")
    if risk.model is not None:
        open_tasks, chance = risk.model.transform(open_tasks), vector_to_array("probability")[1]
    return open_tasks.select(
        "CLAVE", "SOLUCION", "ESTADO_AGRUPADO",
        chance.alias("blocked_probability"),
        F.lit(risk.holdout_auc).cast("double").alias("holdout_auc"),
    )
