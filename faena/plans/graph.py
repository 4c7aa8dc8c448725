"""Dependency chains, root blockers, reach and link clusters of the export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faena import config
from faena.operators import graph as graph_ops
from faena.operators import links
from faena.plans import analytics, reports
from faena.plans.snapshot import Export, today


def dependency_edges(ex: Export) -> DataFrame:
    """Distinct 'depends on' edges (src, dst) from every listing of every project."""
    dep = links.blocking_edges(ex.all_edges, config.BLOCKING_RELATION)
    return dep.select(F.col("CLAVE_ORIGEN").alias("src"), F.col("CLAVE_DESTINO").alias("dst")).filter(
        F.col("dst").isNotNull()
    ).distinct()


def _listed(ex: Export) -> DataFrame:
    return ex.listings.select(F.col("key").alias("_listed")).distinct()


def _with_in_export(ex: Export, df: DataFrame, key: str) -> DataFrame:
    listed = _listed(ex)
    return df.join(listed, F.col(key) == F.col("_listed"), "left").withColumn(
        "in_export", F.col("_listed").isNotNull()
    ).drop("_listed")


def blocker_chains(ex: Export) -> DataFrame:
    """Every issue a blocked in-scope issue waits on, directly or transitively, with its depth."""
    starts = reports.blocked_keys(ex).select(F.col("CLAVE").alias("start"))
    pairs, _ = graph_ops.reach(dependency_edges(ex), starts)
    out = pairs.select(
        F.col("start").alias("CLAVE"), F.col("node").alias("CLAVE_BLOQUEO"),
        F.col("depth").cast("int").alias("depth"),
    )
    return _with_in_export(ex, out, "CLAVE_BLOQUEO")


def root_blockers(ex: Export) -> DataFrame:
    """Reachable blockers that depend on nothing themselves."""
    chains = blocker_chains(ex)
    with_out = dependency_edges(ex).select(F.col("src").alias("_src")).distinct()
    roots = chains.join(with_out, F.col("CLAVE_BLOQUEO") == F.col("_src"), "left_anti")
    return roots.select("CLAVE", F.col("CLAVE_BLOQUEO").alias("CLAVE_RAIZ"), "depth", "in_export")


def dependency_reach(ex: Export) -> DataFrame:
    """Per issue with dependencies: how many issues it transitively waits on.

    An issue that depends on nothing but itself waits on none, at no depth.
    """
    found = graph_ops.reach_counts(dependency_edges(ex))
    return found.select(F.col("node").alias("CLAVE"), "reachable", "max_depth", "on_cycle")


def dependency_schedule(ex: Export) -> DataFrame:
    """Earliest possible end of every open planned in-scope issue once it waits for what it depends on.

    An issue counts with its last listing, unless that plans an end before the start. Issues on a dependency cycle, or depending on one, have no possible end.
    """
    last = analytics.last_listing(ex.clean.select("CLAVE", "issue_pos", "SOLUCION", "ESTADO_AGRUPADO", "INICIO", "FIN"))
    planned = last.filter(
        (F.col("ESTADO_AGRUPADO") != "CERRADA") & F.col("INICIO").isNotNull() & F.col("FIN").isNotNull()
    )
    nodes = graph_ops.cut(planned.select(
        F.col("CLAVE").alias("node"), "SOLUCION", F.to_date("INICIO").alias("start"), F.to_date("FIN").alias("planned_end")
    ).withColumn("days", F.datediff("planned_end", "start")).filter("days >= 0"))
    edges = dependency_edges(ex)
    for side in ("src", "dst"):
        edges = edges.join(nodes.select(F.col("node").alias(side)), side, "left_semi")
    found = graph_ops.schedule(nodes.select("node", "start", "days"), edges, today(ex.cfg))
    scope = ex.scope.select(F.col("key").alias("SOLUCION"))
    return nodes.join(scope, "SOLUCION", "left_semi").join(found, "node", "left").select(
        F.col("node").alias("CLAVE"), "SOLUCION", F.col("planned_end").alias("FIN_PLAN"),
        F.col("end").alias("FIN_POSIBLE"), F.datediff("end", "planned_end").cast("bigint").alias("delay_days"),
        F.col("waits_for").alias("CLAVE_BLOQUEO"),
    )


def blocker_resolution_lag(ex: Export) -> DataFrame:
    """For blocked issues with a closed blocker: whole days from the blocker's last update to the blocked issue's own."""
    from faena.functions import scalars
    from faena.plans import current

    newest = current.newest_listings(ex.clean).select("CLAVE", "updated")
    blocker = newest.select(F.col("CLAVE").alias("CLAVE_BLOQUEO"), F.col("updated").alias("blocker_updated"))
    pairs = analytics.closed_blockers(ex).join(blocker, "CLAVE_BLOQUEO", "left")
    return pairs.join(newest.withColumnRenamed("updated", "blocked_updated"), "CLAVE", "left").select(
        "CLAVE", "CLAVE_BLOQUEO", "SOLUCION", "blocker_updated", "blocked_updated",
        scalars.duration_days(F.col("blocker_updated"), F.col("blocked_updated")).alias("lag_days"),
    )


def link_components(ex: Export) -> DataFrame:
    """Clusters of issues connected by links of any kind, labelled by their least key."""
    edges = ex.all_edges.filter(F.col("CLAVE_DESTINO").isNotNull()).select(
        F.col("CLAVE_ORIGEN").alias("a"), F.col("CLAVE_DESTINO").alias("b")
    )
    vertices = ex.listings.select(F.col("key").alias("v")).unionByName(
        edges.select(F.col("b").alias("v"))
    ).filter(F.col("v").isNotNull())
    labels = graph_ops.components(vertices, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("v").alias("CLAVE"), "component", "size")
