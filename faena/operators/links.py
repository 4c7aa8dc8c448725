"""Link edges between issues, their readable summary, and blocker lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faena import config

EDGE_COLUMNS = ("issue_pos", "link_pos", "CLAVE_ORIGEN", "RELACION", "CLAVE_DESTINO")


def link_edges(issues: DataFrame) -> DataFrame:
    """Directed, labelled edges of each listing's ``links``, in link order.

    Element i of a listing's links emits (type.inward, inwardIssue.key) at
    link_pos 2i when it has an inward side, and (type.outward, outwardIssue.key)
    at 2i + 1 when it has an outward side. Repeats are kept.
    """
    per_link = issues.select(
        "issue_pos", F.col("CLAVE").alias("CLAVE_ORIGEN"),
        F.posexplode("links").alias("i", "link"),
    )
    sides = F.array(
        F.when(F.col("link.inwardIssue").isNotNull(), F.struct(
            (F.col("i") * 2).alias("link_pos"),
            F.col("link.type.inward").alias("RELACION"),
            F.col("link.inwardIssue.key").alias("CLAVE_DESTINO"),
        )),
        F.when(F.col("link.outwardIssue").isNotNull(), F.struct(
            (F.col("i") * 2 + 1).alias("link_pos"),
            F.col("link.type.outward").alias("RELACION"),
            F.col("link.outwardIssue.key").alias("CLAVE_DESTINO"),
        )),
    )
    return per_link.select(
        "issue_pos", "CLAVE_ORIGEN",
        F.explode(F.filter(sides, lambda s: s.isNotNull())).alias("edge"),
    ).select(
        "issue_pos",
        F.col("edge.link_pos").cast("long").alias("link_pos"),
        "CLAVE_ORIGEN",
        F.col("edge.RELACION").alias("RELACION"),
        F.col("edge.CLAVE_DESTINO").alias("CLAVE_DESTINO"),
    )


def blocking_edges(edges: DataFrame, relation: str = config.BLOCKING_RELATION) -> DataFrame:
    """Edges meaning the origin depends on (is blocked by) the target."""
    return edges.filter(F.col("RELACION") == F.lit(relation))


def relations_text(edges: DataFrame) -> DataFrame:
    """One summary per origin key: ``rel: k1, k2; rel2: k3``.

    Targets keep (issue_pos, link_pos) order with duplicates; the parts are
    ordered by relation label in binary order. Both levels are partial
    aggregations, so a key with very many links is combined map-side.
    """
    per_relation = edges.groupBy("CLAVE_ORIGEN", "RELACION").agg(
        F.expr(
            "listagg(CLAVE_DESTINO, ', ') WITHIN GROUP (ORDER BY issue_pos, link_pos)"
        ).alias("targets")
    )
    return per_relation.groupBy(F.col("CLAVE_ORIGEN").alias("CLAVE")).agg(
        F.expr(
            "listagg(concat(RELACION, ': ', targets), '; ') WITHIN GROUP (ORDER BY RELACION)"
        ).alias("RELACIONES")
    )


def blocker_lookup(issues: DataFrame, blocking: DataFrame) -> DataFrame:
    """Listings (any project, any status) of every key some blocking edge targets."""
    targets = blocking.select(F.col("CLAVE_DESTINO").alias("_target")).distinct()
    found = issues.join(targets, F.col("CLAVE") == F.col("_target"), "left_semi")
    return found.select(
        "issue_pos",
        F.col("CLAVE").alias("CLAVE_BLOQUEO"),
        F.col("TITULO").alias("TITULO_BLOQUEO"),
        F.col("CREACION").alias("INICIO_BLOQUEO"),
        F.col("DESCRIPCION").alias("DESCRIPCION_BLOQUEO"),
        F.col("ACTUALIZACION").alias("ACTUALIZACION_BLOQUEO"),
        F.col("RESPONSABLE_SERVICIO").alias("RESPONSABLE_BLOQUEO"),
        F.col("TIPO_SERVICIO").alias("SERVICIO_BLOQUEO"),
    )
