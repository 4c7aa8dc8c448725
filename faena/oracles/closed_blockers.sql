-- Blocked issues waiting on a blocker some listing shows closed.
WITH {export_tables},
blocked AS (SELECT * FROM scoped WHERE ESTADO_AGRUPADO = 'BLOQUEADA'),
rows AS (
  SELECT s.issue_pos, s.SOLUCION, s.CLAVE, s.HBS_RESTANTES, i.CLAVE AS CLAVE_BLOQUEO,
    CAST((SELECT today FROM params) - CAST(date_trunc('day', i.CREACION) AS DATE) AS BIGINT) AS DIAS
  FROM blocked s JOIN blocking b ON s.CLAVE = b.CLAVE_ORIGEN JOIN issues i ON i.CLAVE = b.CLAVE_DESTINO
),
status AS (
  SELECT CLAVE, arg_max(ESTADO, issue_pos) AS blocker_status
  FROM issues GROUP BY CLAVE HAVING count(*) FILTER (ESTADO_AGRUPADO = 'CERRADA') > 0
)
SELECT DISTINCT r.CLAVE, r.CLAVE_BLOQUEO, r.SOLUCION, st.blocker_status
FROM rows r JOIN status st ON st.CLAVE = r.CLAVE_BLOQUEO
