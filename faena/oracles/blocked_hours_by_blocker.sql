-- Per blocking issue, the blocked issues waiting on it and their remaining hours.
WITH {export_tables},
blocked AS (SELECT * FROM scoped WHERE ESTADO_AGRUPADO = 'BLOQUEADA'),
rows AS (
  SELECT s.issue_pos, s.CLAVE, s.HBS_RESTANTES, i.CLAVE AS CLAVE_BLOQUEO,
    CAST((SELECT today FROM params) - CAST(date_trunc('day', i.CREACION) AS DATE) AS BIGINT) AS DIAS
  FROM blocked s JOIN blocking b ON s.CLAVE = b.CLAVE_ORIGEN JOIN issues i ON i.CLAVE = b.CLAVE_DESTINO
),
per_pair AS (
  SELECT CLAVE_BLOQUEO, CLAVE, arg_max(HBS_RESTANTES, issue_pos) AS h, max(DIAS) AS DIAS
  FROM rows GROUP BY CLAVE_BLOQUEO, CLAVE
)
SELECT CLAVE_BLOQUEO, count(*) AS blocked_issues, coalesce(sum(coalesce(h, 0)), 0) AS blocked_hours, max(DIAS) AS DIAS
FROM per_pair GROUP BY CLAVE_BLOQUEO
