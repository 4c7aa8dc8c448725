-- Proration window of each schedulable in-scope task.
WITH {export_tables},
w AS (
  SELECT issue_pos, CLAVE, SOLUCION, CENTRO, ESTADO_AGRUPADO,
    CASE WHEN ESTADO_AGRUPADO = 'CERRADA' THEN CAST(INICIO AS DATE)
         ELSE greatest(CAST(INICIO AS DATE), (SELECT today FROM params)) END AS INICIO_PRORR,
    CAST(FIN AS DATE) AS FIN_PRORR, HBS_ESTIMADAS, HBS_RESTANTES
  FROM scoped
  WHERE TIPO = 'Tarea general' AND SUBTIPO IS DISTINCT FROM 'Hito'
    AND INICIO IS NOT NULL AND FIN IS NOT NULL AND HBS_ESTIMADAS IS NOT NULL
    AND (ESTADO_AGRUPADO = 'CERRADA' OR CAST(FIN AS DATE) >= (SELECT today FROM params))
)
SELECT issue_pos, CLAVE, SOLUCION, CENTRO, ESTADO_AGRUPADO, INICIO_PRORR, FIN_PRORR,
  CAST(FIN_PRORR - INICIO_PRORR + 1 AS BIGINT) AS DIAS_TOTALES, HBS_ESTIMADAS, HBS_RESTANTES
FROM w WHERE FIN_PRORR - INICIO_PRORR + 1 > 0
