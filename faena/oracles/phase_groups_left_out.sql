-- Project and centre groups with blocked or closed work but nothing available.
WITH {export_tables},
r AS (
  SELECT SOLUCION, CENTRO, coalesce(HBS_ESTIMADAS, 0) AS h,
    CASE WHEN ESTADO_AGRUPADO IN ('BACKLOG', 'EN_CURSO') THEN 'DISP'
         WHEN ESTADO_AGRUPADO = 'BLOQUEADA' THEN 'BLK' ELSE 'CERR' END AS b
  FROM scoped WHERE TIPO = 'Tarea general' AND CENTRO IS NOT NULL AND FASE IS NOT NULL
)
SELECT SOLUCION, CENTRO, count(*) FILTER (b = 'BLK') AS blocked_tasks, count(*) FILTER (b = 'CERR') AS closed_tasks,
  coalesce(sum(h) FILTER (b IN ('BLK', 'CERR')), 0) AS hours
FROM r GROUP BY SOLUCION, CENTRO HAVING count(*) FILTER (b = 'DISP') = 0
