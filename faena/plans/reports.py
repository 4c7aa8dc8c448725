"""The five published reports.

Each ``*_ordered`` builder returns the report with the columns that order its
rows at the sink (prefixed ``_o``); the public function drops them. Sorting is
left to the sink so that no intermediate step pays for a global order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faena import schemas
from faena.functions import scalars
from faena.operators import comments as comments_ops
from faena.operators import links, phases, proration
from faena.plans.snapshot import Export, today


def _public(df: DataFrame) -> DataFrame:
    return df.select(*[c for c in df.columns if not c.startswith("_o")])


# -- REGISTROS ---------------------------------------------------------------------

def blocked_keys(ex: Export) -> DataFrame:
    return ex.scoped.filter(F.col("ESTADO_AGRUPADO") == "BLOQUEADA").select("CLAVE").distinct()


def blocked_last_comments(ex: Export) -> DataFrame:
    """Last listed comment (greatest position) of every blocked in-scope issue."""
    keys = blocked_keys(ex)
    last = comments_ops.comments_of(comments_ops.last_listed(ex.comments_near(keys)), keys)
    return keys.join(last, "CLAVE", "left")


def issue_register_ordered(ex: Export) -> DataFrame:
    keys = blocked_keys(ex)
    last = comments_ops.comments_of(comments_ops.last_listed(ex.comments_near(keys)), keys)
    rel = links.relations_text(ex.edges)
    reg = ex.scoped.join(last, "CLAVE", "left").join(rel, "CLAVE", "left")
    blocked = F.col("ESTADO_AGRUPADO") == "BLOQUEADA"
    cols = []
    for c in schemas.REGISTROS_COLUMNS:
        if c in ("FECHA_ULTIMO_COMENTARIO", "AUTOR_ULTIMO_COMENTARIO", "ULTIMO_COMENTARIO"):
            cols.append(F.when(blocked, F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return reg.select(*cols, F.col("issue_pos").alias("_o_issue_pos"))


def issue_register(ex: Export) -> DataFrame:
    """REGISTROS: every in-scope listing with relations and, if blocked, its last comment."""
    return _public(issue_register_ordered(ex))


# -- FASES -------------------------------------------------------------------------

def phase_matrix(ex: Export) -> DataFrame:
    """FASES: estimated hours by project, centre, phase and availability bucket."""
    return phases.phase_matrix(ex.scoped, ex.cfg.phases)


# -- BLOQUEOS ----------------------------------------------------------------------

def blocker_report_ordered(ex: Export) -> DataFrame:
    blocked = ex.scoped.filter(F.col("ESTADO_AGRUPADO") == "BLOQUEADA")
    blocking = ex.blocking
    lookup = links.blocker_lookup(ex.clean, blocking)
    pairs = blocking.select(
        "CLAVE_ORIGEN", "CLAVE_DESTINO",
        F.col("issue_pos").alias("_o_edge_pos"), F.col("link_pos").alias("_o_link_pos"),
    ).join(
        lookup.withColumnRenamed("issue_pos", "_o_blocker_pos"),
        F.col("CLAVE_DESTINO") == F.col("CLAVE_BLOQUEO"),
    ).drop("CLAVE_DESTINO")
    joined = blocked.join(pairs, blocked["CLAVE"] == pairs["CLAVE_ORIGEN"], "left")
    start = F.date_trunc("day", F.col("INICIO_BLOQUEO")).cast("timestamp_ntz")
    return joined.select(
        "SOLUCION", "CLAVE", "ESTADO", "PRIORIDAD", "CLAVE_BLOQUEO", "TITULO_BLOQUEO",
        "DESCRIPCION_BLOQUEO", start.alias("INICIO_BLOQUEO"), "CENTRO", "HBS_RESTANTES",
        "RESPONSABLE_BLOQUEO", "SERVICIO_BLOQUEO",
        scalars.age_days(start, today(ex.cfg)).alias("DIAS"),
        F.col("issue_pos").alias("_o_issue_pos"), "_o_edge_pos", "_o_link_pos", "_o_blocker_pos",
    )


def blocker_report(ex: Export) -> DataFrame:
    """BLOQUEOS: each blocked in-scope listing with each issue it depends on."""
    return _public(blocker_report_ordered(ex))


# -- HBS ---------------------------------------------------------------------------

def task_windows(ex: Export) -> DataFrame:
    return proration.task_windows(ex.scoped, ex.cfg.as_of, keep_null_centre=True)


def task_month_shares(ex: Export) -> DataFrame:
    return proration.month_shares(task_windows(ex))


def monthly_workload(ex: Export, keep_null_centre: bool = False) -> DataFrame:
    """HBS: hours per project, centre and month by status group.

    Closed tasks contribute their history, open ones their forecast. Tasks with
    no centre are left out unless ``keep_null_centre``; then they form a null
    centre whose ID is the project alone.
    """
    windows = proration.task_windows(ex.scoped, ex.cfg.as_of, keep_null_centre=keep_null_centre)
    out = proration.workload_by_month(proration.month_shares(windows))
    ident = F.concat(F.col("SOLUCION"), F.coalesce(F.col("CENTRO"), F.lit("")))
    return out.select(ident.alias("ID"), "*")


# -- COMENTARIOS_BLOQUEO -----------------------------------------------------------

def blocker_keys(ex: Export) -> DataFrame:
    """Distinct keys of the issues that block in-scope work and were found in the export."""
    return _public(blocker_report_ordered(ex)).select("CLAVE_BLOQUEO").filter(
        F.col("CLAVE_BLOQUEO").isNotNull()
    ).distinct()


def blocker_comments(ex: Export, with_id: bool = False) -> DataFrame:
    """COMENTARIOS_BLOQUEO: comments on the blockers created in the look-back window."""
    return _public(blocker_comments_ordered(ex, with_id))


def blocker_comments_ordered(ex: Export, with_id: bool = False) -> DataFrame:
    keys = blocker_keys(ex)
    recent = comments_ops.since(
        comments_ops.comments_of(ex.comments_near(keys, "CLAVE_BLOQUEO"), keys, "CLAVE_BLOQUEO"),
        ex.cfg.as_of, ex.cfg.lookback_days,
    )
    cols = [
        "CLAVE", F.col("created").alias("FECHA_COMENTARIO"),
        F.col("author").alias("AUTOR_COMENTARIO"), F.col("body").alias("COMENTARIO"),
    ]
    if with_id:
        cols.insert(0, "comment_id")
    return recent.select(*cols, F.col("comment_pos").alias("_o_comment_pos"))
