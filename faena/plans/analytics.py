"""Analyses derived from the shared tables and the reports.

Each function takes an ``Export`` (and parameters) and returns a DataFrame. They
are aggregations and joins over the typed tables; where a report row can repeat
an issue (repeated listings, several blockers), the function states which copy
it uses so every measure counts each issue once.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faena import config
from faena.functions import json_values, scalars
from faena.operators import comments as comments_ops
from faena.operators import ingest, proration
from faena.plans import reports
from faena.plans.snapshot import Export, today

OPEN_GROUPS = ("BACKLOG", "BLOQUEADA", "EN_CURSO")


def last_listing(df: DataFrame, key: str = "CLAVE") -> DataFrame:
    """The listing with the greatest ``issue_pos`` of each key.

    ``max_by`` over a struct of all columns is a partial aggregate, so a key
    listed many times is reduced before the shuffle.
    """
    others = [c for c in df.columns if c != key]
    best = F.max_by(F.struct(*others), F.col("issue_pos")).alias("_last")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_last.{c}").alias(c) for c in others])


# -- comments ----------------------------------------------------------------------

def comment_log(ex: Export) -> DataFrame:
    return ex.comments.select("comment_id", "CLAVE", "comment_pos", "created", "author", "body")


def unreadable_comment_dates(ex: Export) -> int:
    """Exported comment rows whose creation time is missing or cannot be parsed; reads that column only."""
    return ex.raw_comments.filter(scalars.parse_utc(F.col("created")).isNull()).count()


def comment_activity_by_author(ex: Export) -> DataFrame:
    """Comments per author and month, and on how many distinct issues."""
    dated = ex.comments.filter(F.col("created").isNotNull()).select(
        "author", F.trunc(F.to_date("created"), "MM").alias("MES"), "CLAVE"
    )
    return dated.groupBy("author", "MES").agg(
        F.count(F.lit(1)).alias("comments"), F.count_distinct("CLAVE").alias("issues")
    )


POSITION_BLOCK = 4096


def comment_thread_stats(ex: Export) -> DataFrame:
    """Per issue: thread size, distinct authors, first and last creation, order quality.

    ``out_of_order`` asks whether creation times, taken in list order, ever go
    back. A busy issue can hold a large share of all comments, so the check is
    split: positions are cut into blocks of ``POSITION_BLOCK`` consecutive
    values, each block is checked on its own (small window), and then only the
    per-block minimum and maximum are compared across consecutive blocks.
    """
    c = ex.comments
    base = c.groupBy("CLAVE").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_distinct("author").alias("authors"),
        F.min("created").alias("first_created"),
        F.max("created").alias("last_created"),
    )
    dated = c.filter(F.col("created").isNotNull()).select(
        "CLAVE", "comment_pos", "created",
        F.floor(F.col("comment_pos") / POSITION_BLOCK).alias("block"),
    )
    in_block = Window.partitionBy("CLAVE", "block").orderBy("comment_pos", "created")
    blocks = dated.withColumn(
        "_back", F.col("created") < F.lag("created").over(in_block)
    ).groupBy("CLAVE", "block").agg(
        F.max(F.col("_back").cast("int")).alias("_back"),
        F.min("created").alias("_lo"),
        F.max("created").alias("_hi"),
    )
    across = Window.partitionBy("CLAVE").orderBy("block")
    per_issue = blocks.withColumn(
        "_step_back", F.col("_lo") < F.lag("_hi").over(across)
    ).groupBy("CLAVE").agg(
        (F.max(F.coalesce(F.col("_back"), F.lit(0))) + F.max(F.coalesce(F.col("_step_back").cast("int"), F.lit(0))) > 0)
        .alias("out_of_order")
    )
    listed = ex.listings.select(F.col("key").alias("_listed")).distinct()
    return base.join(per_issue, "CLAVE", "left").join(
        listed, F.col("CLAVE") == F.col("_listed"), "left"
    ).select(
        "CLAVE", "comments", "authors", "first_created", "last_created",
        F.coalesce(F.col("out_of_order"), F.lit(False)).alias("out_of_order"),
        F.col("_listed").isNotNull().alias("in_export"),
    )


def comment_date_failures(ex: Export) -> DataFrame:
    """Comments whose creation time cannot be read (null, empty or invalid text)."""
    return ex.comments.filter(F.col("created").isNull()).select(
        "comment_id", "CLAVE", F.col("raw_created").alias("raw_created")
    )


def _recent(ex: Export, keys: DataFrame) -> DataFrame:
    recent = comments_ops.since(
        comments_ops.comments_of(ex.comments_near(keys), keys), ex.cfg.as_of, ex.cfg.lookback_days
    )
    return recent.select(
        "comment_id", "CLAVE", F.col("created").alias("FECHA_COMENTARIO"),
        F.col("author").alias("AUTOR_COMENTARIO"), F.col("body").alias("COMENTARIO"),
    )


def recent_comments(ex: Export) -> DataFrame:
    """Comments in the look-back window on any in-scope issue."""
    return _recent(ex, ex.scoped.select("CLAVE").distinct())


def blocked_issue_recent_comments(ex: Export) -> DataFrame:
    """Comments in the look-back window on the blocked in-scope issues themselves."""
    return _recent(ex, reports.blocked_keys(ex))


def last_comment_by_date(ex: Export) -> DataFrame:
    """Per blocked in-scope issue, its newest comment by creation time."""
    keys = reports.blocked_keys(ex)
    newest = comments_ops.comments_of(comments_ops.newest_by_date(ex.comments_near(keys)), keys)
    return keys.join(newest, "CLAVE", "left")


def stale_blocked_issues(ex: Export) -> DataFrame:
    """Blocked in-scope issues silent for longer than the look-back window."""
    keys = reports.blocked_keys(ex)
    last = comments_ops.comments_of(
        ex.comments_near(keys).groupBy("CLAVE").agg(F.max("created").alias("last_activity")), keys
    )
    threshold = F.lit(ex.cfg.as_of - timedelta(days=ex.cfg.lookback_days)).cast("timestamp_ntz")
    joined = keys.join(last, "CLAVE", "left")
    return joined.filter(
        F.col("last_activity").isNull() | (F.col("last_activity") < threshold)
    ).select(
        "CLAVE", scalars.project_of(F.col("CLAVE")).alias("SOLUCION"), "last_activity",
        F.datediff(today(ex.cfg), F.to_date("last_activity")).cast("long").alias("silent_days"),
    )


def approx_distinct_commenters(ex: Export, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct commenters per project (HyperLogLog++, ~1% error)."""
    named = ex.comments.filter(F.col("author").isNotNull())
    return named.groupBy(scalars.project_of(F.col("CLAVE")).alias("SOLUCION")).agg(
        F.approx_count_distinct("author", rsd).cast("double").alias("commenters"),
        F.count(F.lit(1)).alias("comments"),
    )


def approx_top_commented_issues(ex: Export, phi: float = 0.01) -> DataFrame:
    """Issues holding at least a ``phi`` share of all comments.

    Per-issue counts are combined map-side before the shuffle, so even an issue
    holding a third of the comments costs one partial count per partition. The
    total is a single scalar computed first.
    """
    counts = ex.comments.groupBy("CLAVE").agg(F.count(F.lit(1)).alias("n"))
    total = ex.comments.count()
    if total == 0:
        return counts.select("CLAVE", F.lit(0.0).alias("share")).limit(0)
    return counts.select("CLAVE", (F.col("n") / F.lit(float(total))).alias("share")).filter(
        F.col("share") >= F.lit(phi)
    )


# -- blockers ----------------------------------------------------------------------

def _blocker_pairs(ex: Export) -> DataFrame:
    """Distinct (blocked key, blocker key) pairs of BLOQUEOS with the pair's greatest DIAS."""
    rows = reports.blocker_report(ex).filter(F.col("CLAVE_BLOQUEO").isNotNull())
    return rows.groupBy("SOLUCION", "CLAVE", "CLAVE_BLOQUEO").agg(F.max("DIAS").alias("DIAS"))


def blocked_hours_by_blocker(ex: Export) -> DataFrame:
    """Per blocking issue: distinct blocked issues waiting on it and their remaining hours.

    The hours are those of the blocked issue's last listing, also if that one is no longer blocked.
    """
    hours = ex.scoped.groupBy("CLAVE").agg(F.max_by("HBS_RESTANTES", "issue_pos").alias("h"))
    return _blocker_pairs(ex).join(hours, "CLAVE").groupBy("CLAVE_BLOQUEO").agg(
        F.count(F.lit(1)).alias("blocked_issues"),
        F.coalesce(F.sum(F.coalesce(F.col("h"), F.lit(0.0))), F.lit(0.0)).alias("blocked_hours"),
        F.max("DIAS").alias("DIAS"),
    )


def top_blockers(ex: Export, k: int = 20) -> DataFrame:
    """The ``k`` blockers holding up the most blocked issues (then hours, then key)."""
    order = [F.col("blocked_issues").desc(), F.col("blocked_hours").desc(), F.col("CLAVE_BLOQUEO").asc()]
    top = blocked_hours_by_blocker(ex).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "CLAVE_BLOQUEO", "blocked_issues", "blocked_hours",
    )


def blocker_age_by_project(ex: Export) -> DataFrame:
    """Per project: blocking pairs, blocked issues and the age of their blockers."""
    pairs = _blocker_pairs(ex)
    return pairs.groupBy("SOLUCION").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_distinct("CLAVE").alias("blocked_issues"),
        F.max("DIAS").alias("max_days"),
        F.min("DIAS").alias("min_days"),
        F.avg("DIAS").alias("mean_days"),
    )


def approx_blocker_age_quantiles(ex: Export, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of blocker age per project."""
    pairs = _blocker_pairs(ex)
    q = F.percentile_approx("DIAS", [0.5, 0.9], accuracy)
    return pairs.groupBy("SOLUCION").agg(F.count(F.lit(1)).alias("pairs"), q.alias("_q")).select(
        "SOLUCION", "pairs",
        F.col("_q")[0].cast("long").alias("p50"), F.col("_q")[1].cast("long").alias("p90"),
    )


def out_of_scope_blockers(ex: Export) -> DataFrame:
    """Blocking issues of projects outside the report category."""
    pairs = _blocker_pairs(ex).withColumn("project", scalars.project_of(F.col("CLAVE_BLOQUEO")))
    scope_keys = ex.scope.select(F.col("key").alias("_scope"))
    outside = pairs.join(scope_keys, F.col("project") == F.col("_scope"), "left_anti")
    cats = ex.projects.select(
        F.col("key").alias("_pkey"), F.col("project_category.name").alias("category")
    )
    per = outside.groupBy("CLAVE_BLOQUEO", "project").agg(
        F.count_distinct("CLAVE").alias("blocked_issues")
    )
    return per.join(cats, F.col("project") == F.col("_pkey"), "left").select(
        "CLAVE_BLOQUEO", "project", "category", "blocked_issues"
    )


def closed_blockers(ex: Export) -> DataFrame:
    """Blocked issues still waiting on a blocker that some listing shows closed."""
    pairs = _blocker_pairs(ex).select("CLAVE", "CLAVE_BLOQUEO", "SOLUCION").distinct()
    blockers = ex.clean.join(
        pairs.select(F.col("CLAVE_BLOQUEO").alias("CLAVE")).distinct(), "CLAVE", "left_semi"
    )
    status = blockers.groupBy("CLAVE").agg(
        F.max((F.col("ESTADO_AGRUPADO") == "CERRADA").cast("int")).alias("_closed"),
        F.max_by("ESTADO", "issue_pos").alias("blocker_status"),
    ).filter(F.col("_closed") == 1).select(F.col("CLAVE").alias("CLAVE_BLOQUEO"), "blocker_status")
    return pairs.join(status, "CLAVE_BLOQUEO").select(
        "CLAVE", "CLAVE_BLOQUEO", "SOLUCION", "blocker_status"
    )


def blocked_without_blocker(ex: Export) -> DataFrame:
    """Blocked in-scope issues for which no blocking issue was found in the export."""
    rows = reports.blocker_report(ex)
    lonely = rows.groupBy("CLAVE", "SOLUCION").agg(
        F.count("CLAVE_BLOQUEO").alias("_found")
    ).filter(F.col("_found") == 0)
    lost = ex.blocking.groupBy(F.col("CLAVE_ORIGEN").alias("CLAVE")).agg(
        F.count(F.lit(1)).alias("lost_edges")
    )
    return lonely.join(lost, "CLAVE", "left").select(
        "CLAVE", "SOLUCION", F.coalesce(F.col("lost_edges"), F.lit(0)).cast("long").alias("lost_edges")
    )


def dangling_links(ex: Export) -> DataFrame:
    """Links of in-scope issues whose target is not listed in the export."""
    listed = ex.listings.select(F.col("key").alias("_listed")).distinct()
    dangling = ex.edges.join(listed, F.col("CLAVE_DESTINO") == F.col("_listed"), "left_anti")
    known = ex.projects.select(F.col("key").alias("_pkey")).distinct()
    with_project = dangling.withColumn("target_project", scalars.project_of(F.col("CLAVE_DESTINO")))
    return with_project.join(known, F.col("target_project") == F.col("_pkey"), "left").select(
        "issue_pos", "link_pos", "CLAVE_ORIGEN", "RELACION", "CLAVE_DESTINO", "target_project",
        F.col("_pkey").isNotNull().alias("known_project"),
    )


# -- issues and tasks --------------------------------------------------------------

def status_counts_by_project(ex: Export) -> DataFrame:
    """In-scope issues per project, type and status group (each issue's last listing)."""
    latest = last_listing(ex.scoped.select(
        "CLAVE", "issue_pos", "SOLUCION", "TIPO", "ESTADO_AGRUPADO", "HBS_ESTIMADAS", "HBS_RESTANTES"
    ))
    return latest.groupBy("SOLUCION", "TIPO", "ESTADO_AGRUPADO").agg(
        F.count(F.lit(1)).alias("issues"),
        F.coalesce(F.sum("HBS_ESTIMADAS"), F.lit(0.0)).alias("estimated_hours"),
        F.coalesce(F.sum("HBS_RESTANTES"), F.lit(0.0)).alias("remaining_hours"),
    )


def milestones_by_month(ex: Export) -> DataFrame:
    """Milestones due per project and month, and how many are still open."""
    ms = ex.scoped.filter(
        (F.col("SUBTIPO") == F.lit(config.MILESTONE_SUBTYPE)) & F.col("FIN").isNotNull()
    ).select("CLAVE", "issue_pos", "SOLUCION", "FIN", "ESTADO_AGRUPADO")
    latest = last_listing(ms)
    return latest.groupBy("SOLUCION", F.trunc(F.to_date("FIN"), "MM").alias("MES")).agg(
        F.count(F.lit(1)).alias("milestones"),
        F.count_if(F.col("ESTADO_AGRUPADO") != "CERRADA").alias("open"),
    )


def overdue_open_tasks(ex: Export) -> DataFrame:
    """Open in-scope tasks whose planned end has passed (left out of the forecast)."""
    t = today(ex.cfg)
    tasks = proration.schedulable(ex.scoped).filter(
        (F.col("ESTADO_AGRUPADO") != "CERRADA") & F.col("FIN").isNotNull() & (F.to_date("FIN") < t)
    )
    return tasks.select(
        "issue_pos", "CLAVE", "SOLUCION", "CENTRO", "ESTADO", "FIN",
        F.datediff(t, F.to_date("FIN")).cast("long").alias("days_overdue"), "HBS_RESTANTES",
    )


def deadline_risk(ex: Export) -> DataFrame:
    """Open in-scope issues whose deadline has passed or falls before their planned end."""
    t = today(ex.cfg)
    limit, end = F.to_date("LIMITE"), F.to_date("FIN")
    risk = F.when(limit < t, "overdue").when(end.isNotNull() & (end > limit), "after_plan")
    rows = ex.scoped.filter(
        F.col("LIMITE").isNotNull() & (F.col("ESTADO_AGRUPADO") != "CERRADA")
    ).withColumn("risk", risk).filter(F.col("risk").isNotNull())
    slack = F.datediff(limit, F.greatest(t, F.coalesce(end, t))).cast("long")
    return rows.select(
        "issue_pos", "CLAVE", "SOLUCION", "LIMITE", "FIN", "JUSTIFICACION_LIMITE", "risk",
        slack.alias("slack_days"),
    )


def unscheduled_tasks(ex: Export) -> DataFrame:
    """In-scope tasks the monthly workload leaves out, with the first reason."""
    t = today(ex.cfg)
    closed = F.col("ESTADO_AGRUPADO") == "CERRADA"
    s, e = F.to_date("INICIO"), F.to_date("FIN")
    start = F.when(closed, s).otherwise(F.greatest(s, t))
    reason = (
        F.when(F.col("INICIO").isNull(), "no_start")
        .when(F.col("FIN").isNull(), "no_end")
        .when(F.col("HBS_ESTIMADAS").isNull(), "no_estimate")
        .when(F.col("CENTRO").isNull(), "no_centre")
        .when(~closed & (e < t), "ended")
        .when(e < start, "reversed")
    )
    return proration.schedulable(ex.scoped).select(
        "issue_pos", "CLAVE", "SOLUCION", "ESTADO_AGRUPADO", reason.alias("reason")
    ).filter(F.col("reason").isNotNull())


def estimate_vs_remaining(ex: Export) -> DataFrame:
    """Per in-scope project, general tasks whose remaining hours look inconsistent."""
    tasks = ex.scoped.filter(F.col("TIPO") == F.lit(config.TASK_TYPE))
    est, rem = F.col("HBS_ESTIMADAS"), F.col("HBS_RESTANTES")
    return tasks.groupBy("SOLUCION").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.count_if(est.isNull()).alias("missing_estimate"),
        F.count_if(est.isNotNull() & rem.isNotNull() & (rem > est)).alias("over_estimate"),
        F.count_if((F.col("ESTADO_AGRUPADO") == "CERRADA") & (rem > 0)).alias("closed_with_remaining"),
        F.coalesce(F.sum(rem), F.lit(0.0)).alias("remaining_hours"),
    )


def phase_code_anomalies(ex: Export) -> DataFrame:
    """In-scope issues whose phase token is not one of the phases."""
    phases = list(ex.cfg.phases)
    odd = ex.scoped.filter(F.col("FASE").isNotNull() & ~F.col("FASE").isin(*phases))
    stripped = F.upper(F.regexp_replace("FASE", r"(?U)^\s+|\s+$", ""))
    return odd.select("issue_pos", "CLAVE", "FASE", stripped.isin(*phases).alias("case_only"))


def phase_groups_left_out(ex: Export) -> DataFrame:
    from faena.operators import phases as phase_ops

    return phase_ops.phase_groups_left_out(ex.scoped)


def export_profile(ex: Export) -> DataFrame:
    """Size and scope of the export per project."""
    prof = ex.clean.groupBy("SOLUCION").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_distinct("CLAVE").alias("issues"),
        F.coalesce(F.sum("HBS_ESTIMADAS"), F.lit(0.0)).alias("estimated_hours"),
    )
    scope = ex.scope.select(F.col("key").alias("_scope"))
    known = ex.projects.select(F.col("key").alias("_known"))
    return prof.join(scope, F.col("SOLUCION") == F.col("_scope"), "left").join(
        known, F.col("SOLUCION") == F.col("_known"), "left"
    ).select(
        "SOLUCION", "listings", "issues", "estimated_hours",
        F.col("_scope").isNotNull().alias("in_scope"), F.col("_known").isNotNull().alias("known"),
    )


def work_code_collisions(ex: Export) -> DataFrame:
    """Site work codes carried by more than one issue."""
    coded = ex.clean.filter(F.col("ICLAVE").isNotNull()).select("ICLAVE", "CLAVE").distinct()
    return coded.groupBy("ICLAVE").agg(
        F.count(F.lit(1)).alias("issues"), F.array_sort(F.collect_list("CLAVE")).alias("keys")
    ).filter(F.col("issues") >= 2)


def multi_centre_issues(ex: Export) -> DataFrame:
    """Listings assigned to several centres, whose hours stay under one combined centre."""
    bag = F.try_parse_json("fields")
    centres = json_values.value_at(bag, "customfield_16301")
    items = F.try_variant_get(centres, "$", "array<variant>")
    n = F.size(F.filter(items, lambda x: ~F.is_variant_null(x)))
    rows = ex.listings.select(
        "issue_pos", F.col("key").alias("CLAVE"),
        json_values.normalise_value(centres).alias("CENTRO"),
        F.when(items.isNotNull(), n).cast("long").alias("centres"),
    )
    return rows.filter(F.col("centres") >= 2)


def duplicate_listings(ex: Export) -> DataFrame:
    """Keys listed more than once, and whether all copies carry the same fields."""
    canon = F.to_json(F.try_parse_json("fields"))
    rows = ex.listings.select(F.col("key").alias("CLAVE"), "issue_pos", canon.alias("_canon"))
    return rows.groupBy("CLAVE").agg(
        F.count(F.lit(1)).alias("listings"),
        F.min("issue_pos").alias("first_pos"),
        F.max("issue_pos").alias("last_pos"),
        (F.min("_canon").eqNullSafe(F.max("_canon")) & (F.count("_canon") == F.count(F.lit(1)))).alias("identical"),
    ).filter(F.col("listings") >= 2)


def date_parse_failures(ex: Export) -> DataFrame:
    """Issue date values that are present but cannot be read as dates."""
    fields = ("INICIO", "FIN", "LIMITE", "CREACION")
    entries = F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).alias("raw_value"),
                 scalars.parse_utc(F.col(f)).isNull().alias("bad"))
        for f in fields
    ])
    return ex.flat.select(
        "issue_pos", "CLAVE", F.explode(F.filter(entries, lambda e: e["raw_value"].isNotNull() & e["bad"])).alias("e")
    ).select("issue_pos", F.col("e.field").alias("field"), "CLAVE", F.col("e.raw_value").alias("raw_value"))


def drop_empty_columns(ex: Export) -> DataFrame:
    """Which flattened columns hold at least one value."""
    flat = ex.flat
    cols = [c for c in flat.columns if c != "issue_pos"]
    counts = flat.agg(*[F.count(c).alias(c) for c in cols])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("non_null")) for c in cols
    ]))
    return counts.select(stacked.alias("s")).select(
        "s.column_name", "s.non_null", (F.col("s.non_null") > 0).alias("kept")
    )


def field_catalog_check(ex: Export) -> DataFrame:
    """Per report column: whether the catalog still feeds it from the expected field, and how many rows have a value."""
    rows = [
        (column, name, expected, ids, "missing" if not ids else "ok" if expected in ids else "moved")
        for column, name, expected, ids in ingest.field_sources(ex.field_catalog)
    ]
    schema = "column_name string, display_name string, expected_id string, catalog_ids array<string>, state string"
    filled = drop_empty_columns(ex).select("column_name", F.col("non_null").alias("filled"))
    return ex.spark.createDataFrame(rows, schema).join(filled, "column_name")


# -- workload ----------------------------------------------------------------------

def monthly_totals(ex: Export) -> DataFrame:
    return proration.monthly_totals(reports.task_month_shares(ex))


def workload_by_project_month(ex: Export) -> DataFrame:
    """Monthly hours per project, summed over all centres (the null centre included)."""
    per_centre = reports.monthly_workload(ex, keep_null_centre=True)
    from faena.schemas import HBS_MEASURES

    return per_centre.groupBy("SOLUCION", "MES").agg(*[F.sum(m).alias(m) for m in HBS_MEASURES])


def workload_by_centre_forecast(ex: Export, months: int = 3) -> DataFrame:
    """Remaining and open estimated hours per centre for the coming months."""
    first = F.trunc(today(ex.cfg), "MM")
    hbs = reports.monthly_workload(ex).filter(
        (F.col("MES") >= first) & (F.col("MES") < F.add_months(first, months))
    )
    return hbs.groupBy("CENTRO", "MES").agg(
        F.sum("TOTAL_HBS_RESTANTES").alias("remaining"),
        F.sum(F.col("BACKLOG_EST") + F.col("BLOQUEADA_EST") + F.col("EN_CURSO_EST")).alias("open_estimated"),
        F.count_distinct("SOLUCION").alias("projects"),
    )


def closed_hours_reconciliation(ex: Export) -> DataFrame:
    """Closed tasks' estimated hours in HBS against the same tasks' register hours."""
    windows = reports.task_windows(ex).filter(
        (F.col("ESTADO_AGRUPADO") == "CERRADA") & F.col("CENTRO").isNotNull()
    )
    register = windows.groupBy("SOLUCION", "CENTRO").agg(F.sum("HBS_ESTIMADAS").alias("register_closed"))
    workload = reports.monthly_workload(ex).groupBy("SOLUCION", "CENTRO").agg(
        F.sum("CERRADA_EST").alias("workload_closed")
    )
    joined = register.join(workload, ["SOLUCION", "CENTRO"], "left")
    wc = F.coalesce(F.col("workload_closed"), F.lit(0.0))
    return joined.select(
        "SOLUCION", "CENTRO", wc.alias("workload_closed"), "register_closed",
        (wc - F.col("register_closed")).alias("difference"),
    )


def workload_by_responsible(ex: Export) -> DataFrame:
    """Remaining and estimated hours per responsible person and month, across projects.

    The same proration as the monthly workload (history for closed tasks,
    forecast for open ones, centre not required), keyed by the task's
    responsible instead of its project and centre; tasks without a responsible
    form a null group.
    """
    extra = ("RESPONSABLE_SERVICIO",)
    windows = proration.task_windows(ex.scoped, ex.cfg.as_of, keep_null_centre=True, extra=extra)
    shares = proration.month_shares(windows, extra=extra)
    closed = F.col("ESTADO_AGRUPADO") == "CERRADA"
    est = F.col("HBS_ESTIMADAS_PRORR")
    return shares.groupBy("RESPONSABLE_SERVICIO", "MES").agg(
        F.coalesce(F.sum(F.coalesce(F.col("HBS_RESTANTES_PRORR"), F.lit(0.0))), F.lit(0.0)).alias("TOTAL_HBS_RESTANTES"),
        F.coalesce(F.sum(F.when(~closed, est)), F.lit(0.0)).alias("open_estimated"),
        F.coalesce(F.sum(F.when(closed, est)), F.lit(0.0)).alias("closed_estimated"),
        F.count_distinct("CLAVE").alias("tasks"),
    )
