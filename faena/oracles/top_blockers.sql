-- The twenty blockers holding up the most blocked issues.
WITH {export_tables},
blocked AS (SELECT * FROM scoped WHERE ESTADO_AGRUPADO = 'BLOQUEADA'),
rows AS (
  SELECT s.issue_pos, s.SOLUCION, s.CLAVE, s.HBS_RESTANTES, i.CLAVE AS CLAVE_BLOQUEO,
    CAST((SELECT today FROM params) - CAST(date_trunc('day', i.CREACION) AS DATE) AS BIGINT) AS DIAS
  FROM blocked s JOIN blocking b ON s.CLAVE = b.CLAVE_ORIGEN JOIN issues i ON i.CLAVE = b.CLAVE_DESTINO
),
per_pair AS (SELECT CLAVE_BLOQUEO, CLAVE, arg_max(HBS_RESTANTES, issue_pos) AS h FROM rows GROUP BY CLAVE_BLOQUEO, CLAVE),
per AS (
  SELECT CLAVE_BLOQUEO, count(*) AS blocked_issues, coalesce(sum(coalesce(h, 0)), 0) AS blocked_hours
  FROM per_pair GROUP BY CLAVE_BLOQUEO
)
SELECT CAST(row_number() OVER (ORDER BY blocked_issues DESC, blocked_hours DESC, CLAVE_BLOQUEO COLLATE "binary") AS INTEGER) AS rank,
  CLAVE_BLOQUEO, blocked_issues, blocked_hours
FROM per QUALIFY rank <= 20
