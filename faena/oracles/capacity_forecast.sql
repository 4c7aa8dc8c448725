-- Planned remaining hours of each project and coming month against the hours it has been finishing.
WITH {export_tables}, {issue_history},
now AS (SELECT today, CAST(date_trunc('month', today) AS DATE) AS month FROM params),
tasks AS (
  SELECT SOLUCION, CLAVE, HBS_ESTIMADAS FROM scoped QUALIFY issue_pos = max(issue_pos) OVER (PARTITION BY CLAVE)
    AND TIPO = 'Tarea general' AND SUBTIPO IS DISTINCT FROM 'Hito'
),
pace AS (
  SELECT SOLUCION, sum(coalesce(HBS_ESTIMADAS, 0)) / 12 AS pace
  FROM tasks JOIN stretches s USING (CLAVE), params, now
  WHERE s.ESTADO_AGRUPADO = 'CERRADA' AND s.valid_from < as_of AND (s.valid_to IS NULL OR s.valid_to >= as_of)
    AND s.valid_from < now.month AND s.valid_from >= now.month - INTERVAL 12 MONTH
  GROUP BY SOLUCION
),
open_tasks AS (
  SELECT SOLUCION, ESTADO_AGRUPADO, coalesce(HBS_RESTANTES, 0) AS hours, HBS_ESTIMADAS, CAST(INICIO AS DATE) AS first, CAST(FIN AS DATE) AS last
  FROM scoped WHERE TIPO = 'Tarea general' AND SUBTIPO IS DISTINCT FROM 'Hito' AND FIN IS NOT NULL
),
shares AS (
  SELECT SOLUCION, any_value(hours) * count(*) / sum(count(*)) OVER (PARTITION BY task) AS hours, CAST(date_trunc('month', day) AS DATE) AS MES
  FROM (
    SELECT SOLUCION, hours, task, unnest(generate_series(begin_at, last, INTERVAL 1 DAY)) AS day
    FROM (
      SELECT *, row_number() OVER () AS task, CASE WHEN ESTADO_AGRUPADO = 'CERRADA' THEN first ELSE greatest(first, today) END AS begin_at
      FROM open_tasks, now WHERE first IS NOT NULL AND HBS_ESTIMADAS IS NOT NULL
    )
  )
  GROUP BY SOLUCION, task, CAST(date_trunc('month', day) AS DATE)
),
planned AS (SELECT SOLUCION, MES, sum(hours) AS hours FROM shares, now WHERE MES >= month GROUP BY ALL),
overdue AS (
  SELECT SOLUCION, sum(hours) AS hours FROM open_tasks, now WHERE ESTADO_AGRUPADO <> 'CERRADA' AND last < today GROUP BY ALL
),
months AS (
  SELECT SOLUCION, CAST(unnest(generate_series(min(month), max(MES), INTERVAL 1 MONTH)) AS DATE) AS MES
  FROM (SELECT SOLUCION, MES FROM planned UNION ALL SELECT SOLUCION, month FROM overdue, now), now GROUP BY SOLUCION
),
compared AS (
  SELECT m.SOLUCION, m.MES, coalesce(p.hours, 0) AS hours, coalesce(o.hours, 0) AS overdue,
    coalesce(pace, 0) * CASE WHEN m.MES = month THEN (last_day(today) - today + 1) / day(last_day(today)) ELSE 1 END AS capacity
  FROM months m LEFT JOIN planned p USING (SOLUCION, MES) LEFT JOIN overdue o USING (SOLUCION) LEFT JOIN pace USING (SOLUCION), now
)
SELECT SOLUCION, MES, hours AS TOTAL_HBS_RESTANTES, capacity AS HBS_CAPACIDAD, hours / nullif(capacity, 0) * 100 AS HBS_RESTANTES_PCT,
  list_reduce(
    list_prepend(overdue, list(hours - capacity) OVER (PARTITION BY SOLUCION ORDER BY MES)), lambda left_over, more: greatest(0, left_over + more)
  ) AS ARRASTRE
FROM compared
