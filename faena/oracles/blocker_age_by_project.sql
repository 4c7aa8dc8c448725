-- Per project, blocking pairs and the age of their blockers.
WITH {export_tables},
blocked AS (SELECT * FROM scoped WHERE ESTADO_AGRUPADO = 'BLOQUEADA'),
pairs AS (
  SELECT s.SOLUCION, s.CLAVE, i.CLAVE AS CLAVE_BLOQUEO,
    max(CAST((SELECT today FROM params) - CAST(date_trunc('day', i.CREACION) AS DATE) AS BIGINT)) AS DIAS
  FROM blocked s JOIN blocking b ON s.CLAVE = b.CLAVE_ORIGEN JOIN issues i ON i.CLAVE = b.CLAVE_DESTINO
  GROUP BY s.SOLUCION, s.CLAVE, i.CLAVE
)
SELECT SOLUCION, count(*) AS pairs, count(DISTINCT CLAVE) AS blocked_issues, max(DIAS) AS max_days,
  min(DIAS) AS min_days, avg(DIAS) AS mean_days
FROM pairs GROUP BY SOLUCION
