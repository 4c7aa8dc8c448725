-- Which flattened columns hold at least one value.
WITH {export_tables},
n AS (
  SELECT count(CLAVE) AS CLAVE, count(TITULO) AS TITULO, count(ESTADO) AS ESTADO, count(TIPO) AS TIPO,
    count(PRIORIDAD) AS PRIORIDAD, count(DESCRIPCION) AS DESCRIPCION, count(CREACION) AS CREACION,
    count(ACTUALIZACION) AS ACTUALIZACION, count(HBS_ESTIMADAS) AS HBS_ESTIMADAS, count(HBS_RESTANTES) AS HBS_RESTANTES,
    count(CENTRO) AS CENTRO, count(SUBTIPO) AS SUBTIPO, count(INICIO) AS INICIO, count(FIN) AS FIN,
    count(LIMITE) AS LIMITE, count(JUSTIFICACION_LIMITE) AS JUSTIFICACION_LIMITE,
    count(RESPONSABLE_SERVICIO) AS RESPONSABLE_SERVICIO, count(TIPO_SERVICIO) AS TIPO_SERVICIO, count(AGRUPADOR) AS AGRUPADOR
  FROM flat
)
SELECT column_name, CAST(non_null AS BIGINT) AS non_null, non_null > 0 AS kept
FROM n UNPIVOT (non_null FOR column_name IN (CLAVE, TITULO, ESTADO, TIPO, PRIORIDAD, DESCRIPCION, CREACION,
  ACTUALIZACION, HBS_ESTIMADAS, HBS_RESTANTES, CENTRO, SUBTIPO, INICIO, FIN, LIMITE, JUSTIFICACION_LIMITE,
  RESPONSABLE_SERVICIO, TIPO_SERVICIO, AGRUPADOR))
