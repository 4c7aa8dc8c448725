"""What the history of the issues tells: flow between status groups, time blocked, time to answer, delivery times."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faena import config
from faena.operators import history as history_ops
from faena.operators import proration
from faena.plans import analytics, reports
from faena.plans.snapshot import Export, today


def _as_of(ex: Export) -> Column:
    return F.lit(ex.cfg.as_of).cast("timestamp_ntz")


def _scoped_keys(ex: Export) -> DataFrame:
    return ex.scoped.select("CLAVE", "SOLUCION").distinct()


def _past_stretches(ex: Export) -> DataFrame:
    """Stretches of the in-scope issues that began before as_of, with their project; ``end`` is null while they last."""
    past = history_ops.stretches(ex.history).filter(F.col("valid_from") < _as_of(ex))
    ended = F.when(F.col("valid_to") < _as_of(ex), F.col("valid_to"))
    return past.join(_scoped_keys(ex), "CLAVE").withColumn("end", ended)


def monthly_status_flow(ex: Export) -> DataFrame:
    """Per project and month: issues in each status group at its end, and how many were closed and reopened in it.

    Every stretch counts once in the month it starts and once, negatively, in the month it ends. The state at a month's
    end is the running sum of these over a calendar without gaps.
    """
    moves = _past_stretches(ex).select("SOLUCION", "ESTADO_AGRUPADO", F.explode(F.array(
        F.struct(F.col("valid_from").alias("at"), F.lit(1).alias("step")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("step")),
    )).alias("move")).filter(F.col("move.at").isNotNull())
    month, step = F.trunc(F.to_date("move.at"), "MM").alias("MES"), F.col("move.step")
    closed = F.col("ESTADO_AGRUPADO") == "CERRADA"
    per_month = moves.groupBy("SOLUCION", month).agg(
        *[F.sum(F.when(F.col("ESTADO_AGRUPADO") == g, step).otherwise(0)).alias(g) for g in config.STATUS_GROUP_ORDER],
        F.count_if(closed & (step > 0)).alias("closed"), F.count_if(closed & (step < 0)).alias("reopened"),
    )
    last = F.lit((ex.cfg.as_of - timedelta(microseconds=1)).date().replace(day=1))
    calendar = per_month.groupBy("SOLUCION").agg(F.min("MES").alias("first")).select(
        "SOLUCION", F.explode(F.sequence("first", last, F.expr("INTERVAL 1 MONTH"))).alias("MES")
    )
    so_far = Window.partitionBy("SOLUCION").orderBy("MES").rowsBetween(Window.unboundedPreceding, 0)
    return calendar.join(per_month, ["SOLUCION", "MES"], "left").select(
        "SOLUCION", "MES",
        *[F.coalesce(F.sum(g).over(so_far), F.lit(0)).cast("bigint").alias(g) for g in config.STATUS_GROUP_ORDER],
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("closed", "reopened")],
    )


def comment_response_times(ex: Export) -> DataFrame:
    """How long each blocked in-scope issue waited for a first comment by someone other than its responsible.

    People are told apart by account id. The wait starts with the issue's last unbroken blocked stretch.
    """
    keys = reports.blocked_keys(ex)
    blocked = history_ops.stretches(ex.history).filter(F.col("ESTADO_AGRUPADO") == "BLOQUEADA")
    since = keys.join(blocked.groupBy("CLAVE").agg(F.max("valid_from").alias("blocked_at")), "CLAVE", "left")
    comments = ex.comments_near(keys).filter(F.col("account_id").isNotNull() & F.col("created").isNotNull())
    # Several comments by one person at one instant say the same here.
    candidates = comments.select("CLAVE", "created", "account_id").distinct().join(
        since.filter(F.col("blocked_at").isNotNull()), "CLAVE"
    ).filter(F.col("created") >= F.col("blocked_at"))
    per_instant = candidates.groupBy("CLAVE", F.col("created").alias("at")).agg(
        F.min("account_id").alias("first_id"), F.max("account_id").alias("last_id")
    )
    held = history_ops.responsible_at(ex.history.join(keys, "CLAVE", "left_semi"), per_instant)
    # Someone else wrote at that instant unless all who did are the responsible.
    other = F.col("RESPONSABLE_ID").isNull() | (F.col("first_id") != F.col("RESPONSABLE_ID")) | (
        F.col("last_id") != F.col("RESPONSABLE_ID"))
    replies = held.filter(other).groupBy("CLAVE").agg(F.min("at").alias("first_reply"))
    hours = F.timestamp_diff("MICROSECOND", F.col("blocked_at"), F.col("first_reply")) / F.lit(3.6e9)
    return since.join(replies, "CLAVE", "left").select(
        "CLAVE", F.substring_index("CLAVE", "-", 1).alias("SOLUCION"), "blocked_at", "first_reply", hours.alias("hours")
    )


def blocked_time(ex: Export) -> DataFrame:
    """TIEMPO_BLOQUEO: how often and how long each in-scope issue has been blocked, up to as_of."""
    length = F.coalesce("end", _as_of(ex)) - F.col("valid_from")
    return _past_stretches(ex).filter(F.col("ESTADO_AGRUPADO") == "BLOQUEADA").groupBy("SOLUCION", "CLAVE").agg(
        F.count(F.lit(1)).alias("VECES"),
        F.sum(length).alias("TIEMPO_BLOQUEADA"),
        F.max(length).alias("MAYOR_BLOQUEO"),
        F.max(F.col("end").isNull()).alias("BLOQUEADA_AHORA"),
    )


def _days(start: str, end: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / F.lit(8.64e10)


def delivery_times(ex: Export) -> DataFrame:
    """Per project and month: how long the issues closed then had taken, and where that time went.

    An issue counts in the month of its last closing, if it is still closed at as_of.
    """
    spent = _past_stretches(ex).groupBy("SOLUCION", "CLAVE").agg(
        F.min("valid_from").alias("start"),
        F.max(F.struct("valid_from", "ESTADO_AGRUPADO")).alias("last"),
        *[F.coalesce(F.sum(F.when(F.col("ESTADO_AGRUPADO") == g, _days("valid_from", "end"))), F.lit(0.0)).alias(g)
          for g in config.STATUS_GROUP_ORDER],
    ).filter(F.col("last.ESTADO_AGRUPADO") == "CERRADA").withColumn("closed_at", F.col("last.valid_from"))
    lead = spent.withColumns({"lead": _days("start", "closed_at"), "MES": F.trunc(F.to_date("closed_at"), "MM")})
    # The least value that a share of the issues does not exceed is the one at that rank; equal values are one row.
    counts = lead.groupBy("SOLUCION", "MES", "lead").agg(F.count(F.lit(1)).alias("n"))
    month = Window.partitionBy("SOLUCION", "MES")
    ranked = counts.withColumns({
        "upto": F.sum("n").over(month.orderBy("lead").rowsBetween(Window.unboundedPreceding, 0)), "all": F.sum("n").over(month),
    })
    quantiles = ranked.groupBy("SOLUCION", "MES").agg(*[
        F.min(F.when(F.col("upto") * 100 >= F.col("all") * percent, F.col("lead"))).alias(name)
        for name, percent in (("median_days", 50), ("p85_days", 85))
    ])
    means = lead.groupBy("SOLUCION", "MES").agg(
        F.count(F.lit(1)).alias("issues"), F.avg("BACKLOG").alias("backlog_days"),
        F.avg("EN_CURSO").alias("in_progress_days"), F.avg("BLOQUEADA").alias("blocked_days"),
    )
    return means.join(quantiles, ["SOLUCION", "MES"]).select(
        "SOLUCION", "MES", "issues", "median_days", "p85_days", "backlog_days", "in_progress_days", "blocked_days"
    )


def capacity_forecast(ex: Export, months: int = 12) -> DataFrame:
    """Per project and coming month: planned remaining hours, the hours it can be expected to finish, and the backlog left.

    A project's pace is the estimated hours of the tasks that it finished in the last full ``months``, per month; the
    current month only counts from today. Hours beyond the pace are carried over to the next month, starting with those
    of overdue tasks.
    """
    ex = ex.share_issues()
    now = today(ex.cfg)
    this_month = F.trunc(now, "MM")
    tasks = proration.schedulable(analytics.last_listing(
        ex.scoped.select("CLAVE", "issue_pos", "TIPO", "SUBTIPO", "HBS_ESTIMADAS")
    ))
    finished = _past_stretches(ex).filter(
        F.col("end").isNull() & (F.col("ESTADO_AGRUPADO") == "CERRADA")
        & (F.col("valid_from") >= F.add_months(this_month, -months)) & (F.col("valid_from") < this_month)
    )
    pace = finished.join(tasks, "CLAVE").groupBy("SOLUCION").agg((F.sum("HBS_ESTIMADAS") / months).alias("pace"))
    planned = analytics.workload_by_project_month(ex).filter(F.col("MES") >= this_month).select(
        "SOLUCION", "MES", "TOTAL_HBS_RESTANTES"
    )
    overdue = analytics.overdue_open_tasks(ex).groupBy("SOLUCION").agg(
        F.coalesce(F.sum("HBS_RESTANTES"), F.lit(0.0)).alias("overdue")
    )
    last = planned.groupBy("SOLUCION").agg(F.max("MES").alias("last"))
    calendar = last.join(overdue, "SOLUCION", "full").join(pace, "SOLUCION", "left").select(
        "SOLUCION", "overdue", "pace",
        F.explode(F.sequence(this_month, F.coalesce("last", this_month), F.expr("INTERVAL 1 MONTH"))).alias("MES"),
    )
    left_of_month = (F.datediff(F.last_day(now), now) + 1) / F.dayofmonth(F.last_day(now))
    rows = calendar.join(planned, ["SOLUCION", "MES"], "left").fillna(0.0, ["TOTAL_HBS_RESTANTES", "overdue", "pace"])
    capacity = F.col("pace") * F.when(F.col("MES") == this_month, left_of_month).otherwise(1.0)
    # What is carried over never falls below zero: it is the running sum of the excess above its lowest point so far.
    so_far = Window.partitionBy("SOLUCION").orderBy("MES").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("HBS_CAPACIDAD", capacity).withColumn(
        "excess", F.sum(F.col("TOTAL_HBS_RESTANTES") - F.col("HBS_CAPACIDAD")).over(so_far)
    )
    lowest = F.least(-F.col("overdue"), F.min("excess").over(so_far))
    return rows.select(
        "SOLUCION", "MES", "TOTAL_HBS_RESTANTES", "HBS_CAPACIDAD",
        F.when(F.col("HBS_CAPACIDAD") != 0, F.col("TOTAL_HBS_RESTANTES") / F.col("HBS_CAPACIDAD") * 100).alias("HBS_RESTANTES_PCT"),
        (F.col("excess") - lowest).alias("ARRASTRE"),
    )


def daily_changes(ex: Export, days: int = 1) -> DataFrame:
    """CAMBIOS: in-scope issues whose status or responsible changed in the last days, that were commented or lost blockers.

    States are compared at the two ends of the window, so what was undone within it does not count.
    """
    from faena.plans.graph import dependency_edges

    start = F.lit(ex.cfg.as_of - timedelta(days=days)).cast("timestamp_ntz")
    moments = {"old": start, "new": _as_of(ex)}

    def state(at: Column) -> Column:
        held = (F.col("valid_from") < at) & (F.col("valid_to").isNull() | (F.col("valid_to") >= at))
        return F.max(F.when(held, F.struct("ESTADO", "ESTADO_AGRUPADO", "RESPONSABLE_ID", "RESPONSABLE")))

    states = ex.history.groupBy("CLAVE").agg(*[state(at).alias(name) for name, at in moments.items()])
    keys = _scoped_keys(ex)
    comments = ex.comments_near(keys).filter((F.col("created") >= start) & (F.col("created") < _as_of(ex)))
    comments = comments.groupBy("CLAVE").agg(F.count(F.lit(1)).alias("COMENTARIOS"))
    closed = states.filter(
        (F.col("new.ESTADO_AGRUPADO") == "CERRADA") & ~F.col("old.ESTADO_AGRUPADO").eqNullSafe(F.lit("CERRADA"))
    ).select(F.col("CLAVE").alias("dst"))
    unblocked = dependency_edges(ex).filter(F.col("src") != F.col("dst")).join(closed, "dst", "left_semi").groupBy(
        F.col("src").alias("CLAVE")
    ).agg(F.count(F.lit(1)).alias("BLOQUEOS_CERRADOS"))
    rows = keys.join(states, "CLAVE", "left").join(comments, "CLAVE", "left").join(unblocked, "CLAVE", "left")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("COMENTARIOS", "BLOQUEOS_CERRADOS")]
    same = F.lit(True)
    for c in ("ESTADO", "RESPONSABLE_ID", "RESPONSABLE"):
        same = same & F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))
    changed = (F.col("old").isNull() & F.col("new").isNotNull()) | ~same
    return rows.filter(changed | F.col("COMENTARIOS").isNotNull() | F.col("BLOQUEOS_CERRADOS").isNotNull()).select(
        "CLAVE", "SOLUCION", F.col("old.ESTADO").alias("ESTADO_ANTES"), F.col("new.ESTADO").alias("ESTADO"),
        F.col("old.RESPONSABLE").alias("RESPONSABLE_ANTES"), F.col("new.RESPONSABLE").alias("RESPONSABLE"), *counts,
    )
