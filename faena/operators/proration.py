"""Spreading task hours over calendar months.

A task's window is its planned [start, end] in whole UTC days: closed tasks keep
their full plan (history), open ones start no earlier than today (forecast) and
are left out once their end has passed. Each month the window touches receives
the share of hours proportional to its calendar days in the window.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faena import config


def today_of(as_of: datetime) -> Column:
    """UTC date of the run's as-of instant."""
    return F.to_date(F.lit(as_of).cast("timestamp_ntz"))


def schedulable(issues: DataFrame) -> DataFrame:
    """General tasks that are not milestones (a missing subtype passes)."""
    return issues.filter(
        (F.col("TIPO") == F.lit(config.TASK_TYPE))
        & ~F.col("SUBTIPO").eqNullSafe(F.lit(config.MILESTONE_SUBTYPE))
    )


def task_windows(
    issues: DataFrame, as_of: datetime, keep_null_centre: bool = True, extra: tuple[str, ...] = ()
) -> DataFrame:
    """Proration window of each schedulable task with dates and an estimate.

    ``extra`` columns of the issues are carried along unchanged.
    """
    today = today_of(as_of)
    tasks = schedulable(issues).filter(
        F.col("INICIO").isNotNull() & F.col("FIN").isNotNull() & F.col("HBS_ESTIMADAS").isNotNull()
    )
    if not keep_null_centre:
        tasks = tasks.filter(F.col("CENTRO").isNotNull())
    closed = F.col("ESTADO_AGRUPADO") == F.lit("CERRADA")
    s, e = F.to_date("INICIO"), F.to_date("FIN")
    windows = tasks.select(
        "issue_pos", "CLAVE", "SOLUCION", "CENTRO", "ESTADO_AGRUPADO",
        F.when(closed, s).otherwise(F.greatest(s, today)).alias("INICIO_PRORR"),
        e.alias("FIN_PRORR"),
        "HBS_ESTIMADAS", "HBS_RESTANTES", *extra,
    ).filter(closed | (F.col("FIN_PRORR") >= today))
    total = (F.datediff("FIN_PRORR", "INICIO_PRORR") + 1).cast("long")
    return windows.select(
        "issue_pos", "CLAVE", "SOLUCION", "CENTRO", "ESTADO_AGRUPADO",
        "INICIO_PRORR", "FIN_PRORR", total.alias("DIAS_TOTALES"),
        "HBS_ESTIMADAS", "HBS_RESTANTES", *extra,
    ).filter(F.col("DIAS_TOTALES") > 0)


def month_shares(windows: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per task and calendar month its window touches, with its share.

    The window is filtered before it is expanded, so ``sequence`` only sees
    ordered bounds; both bounds are month starts so the last month is never lost.
    """
    months = F.sequence(
        F.trunc("INICIO_PRORR", "MM"), F.trunc("FIN_PRORR", "MM"), F.expr("INTERVAL 1 MONTH")
    )
    exploded = windows.select("*", F.explode(months).alias("MES"))
    days = (
        F.datediff(F.least("FIN_PRORR", F.last_day("MES")), F.greatest("INICIO_PRORR", "MES")) + 1
    ).cast("long")
    return exploded.select(
        "issue_pos", "MES", "CLAVE", "SOLUCION", "CENTRO", "ESTADO_AGRUPADO", *extra,
        days.alias("DIAS_EN_MES"),
        (F.col("HBS_ESTIMADAS") * days / F.col("DIAS_TOTALES")).alias("HBS_ESTIMADAS_PRORR"),
        (F.col("HBS_RESTANTES") * days / F.col("DIAS_TOTALES")).alias("HBS_RESTANTES_PRORR"),
    )


def monthly_totals(shares: DataFrame) -> DataFrame:
    """Shares summed per project, centre, month and status group (centre required)."""
    return shares.filter(F.col("CENTRO").isNotNull()).groupBy(
        "SOLUCION", "CENTRO", "MES", "ESTADO_AGRUPADO"
    ).agg(
        F.sum("HBS_ESTIMADAS_PRORR").alias("HBS_ESTIMADAS_PRORR"),
        F.coalesce(F.sum("HBS_RESTANTES_PRORR"), F.lit(0.0)).alias("HBS_RESTANTES_PRORR"),
    )


def workload_by_month(shares: DataFrame, keys=("SOLUCION", "CENTRO", "MES")) -> DataFrame:
    """Pivot of the shares: remaining and estimated hours per status group.

    A single aggregate of conditional sums over the fixed status groups, so every
    group column exists whatever statuses appear, and only one shuffle happens.
    """
    groups = config.STATUS_GROUP_ORDER
    is_g = {g: F.col("ESTADO_AGRUPADO") == F.lit(g) for g in groups}
    rem = F.coalesce(F.col("HBS_RESTANTES_PRORR"), F.lit(0.0))
    aggs = [F.coalesce(F.sum(F.when(is_g[g], rem)), F.lit(0.0)).alias(g) for g in groups]
    aggs += [
        F.coalesce(F.sum(F.when(is_g[g], F.col("HBS_ESTIMADAS_PRORR"))), F.lit(0.0)).alias(f"{g}_EST")
        for g in groups
    ]
    out = shares.groupBy(*keys).agg(*aggs)
    total = sum((F.col(g) for g in groups[1:]), F.col(groups[0]))
    return out.select(
        *keys, *groups, total.alias("TOTAL_HBS_RESTANTES"), *[f"{g}_EST" for g in groups]
    )
