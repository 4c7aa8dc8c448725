-- HBS: prorated hours per project, centre and month by status group.
WITH {export_tables},
tasks AS (
  SELECT * FROM scoped
  WHERE TIPO = 'Tarea general' AND SUBTIPO IS DISTINCT FROM 'Hito'
    AND INICIO IS NOT NULL AND FIN IS NOT NULL AND HBS_ESTIMADAS IS NOT NULL AND CENTRO IS NOT NULL
),
win AS (
  SELECT SOLUCION, CENTRO, ESTADO_AGRUPADO, HBS_ESTIMADAS, HBS_RESTANTES,
    CASE WHEN ESTADO_AGRUPADO = 'CERRADA' THEN CAST(INICIO AS DATE)
         ELSE greatest(CAST(INICIO AS DATE), (SELECT today FROM params)) END AS s,
    CAST(FIN AS DATE) AS e
  FROM tasks
  WHERE ESTADO_AGRUPADO = 'CERRADA' OR CAST(FIN AS DATE) >= (SELECT today FROM params)
),
win2 AS (SELECT *, (e - s) + 1 AS T FROM win WHERE (e - s) + 1 > 0),
shares AS (
  SELECT w.*, CAST(m AS DATE) AS MES,
    (least(e, last_day(CAST(m AS DATE))) - greatest(s, CAST(m AS DATE))) + 1 AS d
  FROM win2 w, unnest(generate_series(CAST(date_trunc('month', s) AS DATE), CAST(date_trunc('month', e) AS DATE), INTERVAL 1 MONTH)) AS g(m)
),
agg AS (
  SELECT SOLUCION, CENTRO, MES,
    coalesce(sum(CASE WHEN ESTADO_AGRUPADO = 'BACKLOG' THEN coalesce(HBS_RESTANTES, 0) * d / T END), 0) AS BACKLOG,
    coalesce(sum(CASE WHEN ESTADO_AGRUPADO = 'BLOQUEADA' THEN coalesce(HBS_RESTANTES, 0) * d / T END), 0) AS BLOQUEADA,
    coalesce(sum(CASE WHEN ESTADO_AGRUPADO = 'CERRADA' THEN coalesce(HBS_RESTANTES, 0) * d / T END), 0) AS CERRADA,
    coalesce(sum(CASE WHEN ESTADO_AGRUPADO = 'EN_CURSO' THEN coalesce(HBS_RESTANTES, 0) * d / T END), 0) AS EN_CURSO,
    coalesce(sum(CASE WHEN ESTADO_AGRUPADO = 'BACKLOG' THEN HBS_ESTIMADAS * d / T END), 0) AS BACKLOG_EST,
    coalesce(sum(CASE WHEN ESTADO_AGRUPADO = 'BLOQUEADA' THEN HBS_ESTIMADAS * d / T END), 0) AS BLOQUEADA_EST,
    coalesce(sum(CASE WHEN ESTADO_AGRUPADO = 'CERRADA' THEN HBS_ESTIMADAS * d / T END), 0) AS CERRADA_EST,
    coalesce(sum(CASE WHEN ESTADO_AGRUPADO = 'EN_CURSO' THEN HBS_ESTIMADAS * d / T END), 0) AS EN_CURSO_EST
  FROM shares GROUP BY SOLUCION, CENTRO, MES
)
SELECT SOLUCION || CENTRO AS ID, SOLUCION, CENTRO, MES,
  BACKLOG, BLOQUEADA, CERRADA, EN_CURSO, BACKLOG + BLOQUEADA + CERRADA + EN_CURSO AS TOTAL_HBS_RESTANTES,
  BACKLOG_EST, BLOQUEADA_EST, CERRADA_EST, EN_CURSO_EST
FROM agg
