-- Blocked in-scope issues silent for longer than the look-back window.
WITH {export_tables},
k AS (SELECT DISTINCT CLAVE FROM scoped WHERE ESTADO_AGRUPADO = 'BLOQUEADA'),
last AS (SELECT CLAVE, max(created) AS last_activity FROM comments GROUP BY CLAVE)
SELECT k.CLAVE, split_part(k.CLAVE, '-', 1) AS SOLUCION, l.last_activity,
  CAST((SELECT today FROM params) - CAST(l.last_activity AS DATE) AS BIGINT) AS silent_days
FROM k LEFT JOIN last l ON k.CLAVE = l.CLAVE
WHERE l.last_activity IS NULL OR l.last_activity < (SELECT as_of FROM params) - INTERVAL 14 DAY
