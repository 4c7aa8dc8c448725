-- Closed tasks' estimated hours in HBS against the same tasks' register hours.
WITH {export_tables},
win AS (
  SELECT issue_pos, CLAVE, SOLUCION, CENTRO, ESTADO_AGRUPADO, HBS_ESTIMADAS, HBS_RESTANTES,
    CASE WHEN ESTADO_AGRUPADO = 'CERRADA' THEN CAST(INICIO AS DATE)
         ELSE greatest(CAST(INICIO AS DATE), (SELECT today FROM params)) END AS s,
    CAST(FIN AS DATE) AS e
  FROM scoped
  WHERE TIPO = 'Tarea general' AND SUBTIPO IS DISTINCT FROM 'Hito'
    AND INICIO IS NOT NULL AND FIN IS NOT NULL AND HBS_ESTIMADAS IS NOT NULL
    AND (ESTADO_AGRUPADO = 'CERRADA' OR CAST(FIN AS DATE) >= (SELECT today FROM params))
),
win2 AS (SELECT *, (e - s) + 1 AS T FROM win WHERE (e - s) + 1 > 0),
shares AS (
  SELECT w.*, CAST(m AS DATE) AS MES,
    (least(e, last_day(CAST(m AS DATE))) - greatest(s, CAST(m AS DATE))) + 1 AS d
  FROM win2 w, unnest(generate_series(CAST(date_trunc('month', s) AS DATE), CAST(date_trunc('month', e) AS DATE), INTERVAL 1 MONTH)) AS g(m)
),
reg AS (
  SELECT SOLUCION, CENTRO, sum(HBS_ESTIMADAS) AS register_closed
  FROM win2 WHERE ESTADO_AGRUPADO = 'CERRADA' AND CENTRO IS NOT NULL GROUP BY SOLUCION, CENTRO
),
wl AS (
  SELECT SOLUCION, CENTRO, sum(HBS_ESTIMADAS * d / T) AS workload_closed
  FROM shares WHERE ESTADO_AGRUPADO = 'CERRADA' AND CENTRO IS NOT NULL GROUP BY SOLUCION, CENTRO
)
SELECT r.SOLUCION, r.CENTRO, coalesce(w.workload_closed, 0) AS workload_closed, r.register_closed,
  coalesce(w.workload_closed, 0) - r.register_closed AS difference
FROM reg r LEFT JOIN wl w ON r.SOLUCION = w.SOLUCION AND r.CENTRO = w.CENTRO
