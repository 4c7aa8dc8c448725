-- Open in-scope tasks whose planned end has passed.
WITH {export_tables}
SELECT issue_pos, CLAVE, SOLUCION, CENTRO, ESTADO, FIN,
  CAST((SELECT today FROM params) - CAST(FIN AS DATE) AS BIGINT) AS days_overdue, HBS_RESTANTES
FROM scoped
WHERE TIPO = 'Tarea general' AND SUBTIPO IS DISTINCT FROM 'Hito' AND ESTADO_AGRUPADO <> 'CERRADA'
  AND FIN IS NOT NULL AND CAST(FIN AS DATE) < (SELECT today FROM params)
