-- Blocking issues of projects outside the report category.
WITH {export_tables},
blocked AS (SELECT * FROM scoped WHERE ESTADO_AGRUPADO = 'BLOQUEADA'),
rows AS (
  SELECT s.issue_pos, s.SOLUCION, s.CLAVE, s.HBS_RESTANTES, i.CLAVE AS CLAVE_BLOQUEO,
    CAST((SELECT today FROM params) - CAST(date_trunc('day', i.CREACION) AS DATE) AS BIGINT) AS DIAS
  FROM blocked s JOIN blocking b ON s.CLAVE = b.CLAVE_ORIGEN JOIN issues i ON i.CLAVE = b.CLAVE_DESTINO
)
SELECT r.CLAVE_BLOQUEO, split_part(r.CLAVE_BLOQUEO, '-', 1) AS project,
  (SELECT p.project_category.name FROM projects p WHERE p.key = split_part(r.CLAVE_BLOQUEO, '-', 1)) AS category,
  count(DISTINCT r.CLAVE) AS blocked_issues
FROM rows r WHERE split_part(r.CLAVE_BLOQUEO, '-', 1) NOT IN (SELECT key FROM scope)
GROUP BY r.CLAVE_BLOQUEO
