-- Per in-scope project, general tasks whose remaining hours look inconsistent.
WITH {export_tables}
SELECT SOLUCION, count(*) AS tasks,
  count(*) FILTER (HBS_ESTIMADAS IS NULL) AS missing_estimate,
  count(*) FILTER (HBS_ESTIMADAS IS NOT NULL AND HBS_RESTANTES IS NOT NULL AND HBS_RESTANTES > HBS_ESTIMADAS) AS over_estimate,
  count(*) FILTER (ESTADO_AGRUPADO = 'CERRADA' AND HBS_RESTANTES > 0) AS closed_with_remaining,
  coalesce(sum(HBS_RESTANTES), 0) AS remaining_hours
FROM scoped WHERE TIPO = 'Tarea general' GROUP BY SOLUCION
