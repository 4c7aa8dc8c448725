"""Declared schemas of the exported tables and of the published reports."""

from __future__ import annotations

from pyspark.sql import types as T

PROJECTS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("project_category", T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("description", T.StringType()),
    ])),
    T.StructField("archived", T.BooleanType()),
])

FIELD_CATALOG = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("custom", T.BooleanType()),
    T.StructField("schema_type", T.StringType()),
])

ISSUE_PAGES = T.StructType([
    T.StructField("start_at", T.LongType()),
    T.StructField("max_results", T.IntegerType()),
    T.StructField("total", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("issues", T.ArrayType(T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("fields", T.StringType()),
    ]))),
])

ISSUE_COMMENTS = T.StructType([
    T.StructField("comment_id", T.LongType()),
    T.StructField("issue_key", T.StringType()),
    T.StructField("position", T.LongType()),
    T.StructField("created", T.StringType()),
    T.StructField("updated", T.StringType()),
    T.StructField("author", T.StructType([
        T.StructField("account_id", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("active", T.BooleanType()),
    ])),
    T.StructField("body", T.StringType()),
    T.StructField("visibility", T.StringType()),
    T.StructField("exported_at", T.TimestampType()),
])

ISSUE_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("issue_key", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("field", T.StringType()),
    T.StructField("from_id", T.StringType()),
    T.StructField("from_text", T.StringType()),
    T.StructField("to_id", T.StringType()),
    T.StructField("to_text", T.StringType()),
])

# Shape of one element of the ``issuelinks`` field.
ISSUE_LINKS = (
    "array<struct<id: string, type: struct<id: string, name: string, inward: string, "
    "outward: string>, inwardIssue: struct<id: string, key: string>, "
    "outwardIssue: struct<id: string, key: string>>>"
)

# Typed issue table shared by every report, in column order.
CLEAN_ISSUE_COLUMNS = (
    "issue_pos", "CLAVE", "SOLUCION", "CENTRO", "FASE", "TITULO", "DESCRIPCION",
    "INICIO", "FIN", "LIMITE", "CREACION", "ACTUALIZACION", "ESTADO", "CLAVE_MCMI",
    "TIPO", "SUBTIPO", "HBS_ESTIMADAS", "HBS_RESTANTES", "ESTADO_AGRUPADO",
    "RESPONSABLE_SERVICIO", "TIPO_SERVICIO", "DIAS", "PRIORIDAD", "AGRUPADOR",
    "JUSTIFICACION_LIMITE", "ICLAVE",
)

REGISTROS_COLUMNS = (
    "SOLUCION", "CENTRO", "CLAVE", "FASE", "TITULO", "DESCRIPCION", "INICIO", "FIN",
    "LIMITE", "ACTUALIZACION", "ESTADO", "CLAVE_MCMI", "TIPO", "SUBTIPO",
    "HBS_ESTIMADAS", "HBS_RESTANTES", "ESTADO_AGRUPADO", "RESPONSABLE_SERVICIO",
    "TIPO_SERVICIO", "DIAS", "PRIORIDAD", "AGRUPADOR", "JUSTIFICACION_LIMITE",
    "FECHA_ULTIMO_COMENTARIO", "AUTOR_ULTIMO_COMENTARIO", "ULTIMO_COMENTARIO",
    "RELACIONES",
)

BLOQUEOS_COLUMNS = (
    "SOLUCION", "CLAVE", "ESTADO", "PRIORIDAD", "CLAVE_BLOQUEO", "TITULO_BLOQUEO",
    "DESCRIPCION_BLOQUEO", "INICIO_BLOQUEO", "CENTRO", "HBS_RESTANTES",
    "RESPONSABLE_BLOQUEO", "SERVICIO_BLOQUEO", "DIAS",
)

HBS_MEASURES = (
    "BACKLOG", "BLOQUEADA", "CERRADA", "EN_CURSO", "TOTAL_HBS_RESTANTES",
    "BACKLOG_EST", "BLOQUEADA_EST", "CERRADA_EST", "EN_CURSO_EST",
)

COMENTARIOS_COLUMNS = ("CLAVE", "FECHA_COMENTARIO", "AUTOR_COMENTARIO", "COMENTARIO")
