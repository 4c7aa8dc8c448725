-- Prorated hours per responsible person and month.
WITH {export_tables},
win AS (
  SELECT CLAVE, RESPONSABLE_SERVICIO, ESTADO_AGRUPADO, HBS_ESTIMADAS, HBS_RESTANTES,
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
)
SELECT RESPONSABLE_SERVICIO, MES,
  coalesce(sum(coalesce(HBS_RESTANTES, 0) * d / T), 0) AS TOTAL_HBS_RESTANTES,
  coalesce(sum(HBS_ESTIMADAS * d / T) FILTER (ESTADO_AGRUPADO <> 'CERRADA'), 0) AS open_estimated,
  coalesce(sum(HBS_ESTIMADAS * d / T) FILTER (ESTADO_AGRUPADO = 'CERRADA'), 0) AS closed_estimated,
  count(DISTINCT CLAVE) AS tasks
FROM shares GROUP BY RESPONSABLE_SERVICIO, MES
