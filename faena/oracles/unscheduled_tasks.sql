-- In-scope tasks the monthly workload leaves out, with the first reason.
WITH {export_tables},
c AS (
  SELECT *, CAST(INICIO AS DATE) AS s, CAST(FIN AS DATE) AS e,
    CASE WHEN ESTADO_AGRUPADO = 'CERRADA' THEN CAST(INICIO AS DATE)
         ELSE greatest(CAST(INICIO AS DATE), (SELECT today FROM params)) END AS start
  FROM scoped WHERE TIPO = 'Tarea general' AND SUBTIPO IS DISTINCT FROM 'Hito'
),
r AS (
  SELECT issue_pos, CLAVE, SOLUCION, ESTADO_AGRUPADO,
    CASE WHEN INICIO IS NULL THEN 'no_start' WHEN FIN IS NULL THEN 'no_end'
         WHEN HBS_ESTIMADAS IS NULL THEN 'no_estimate' WHEN CENTRO IS NULL THEN 'no_centre'
         WHEN ESTADO_AGRUPADO <> 'CERRADA' AND e < (SELECT today FROM params) THEN 'ended'
         WHEN e < start THEN 'reversed' END AS reason
  FROM c
)
SELECT * FROM r WHERE reason IS NOT NULL
