-- Days from the last update of a closed blocker to that of the issue it blocked.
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
), updates AS (
  SELECT CLAVE, max(TRY_CAST(ACTUALIZACION AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS updated FROM issues GROUP BY CLAVE
)
SELECT DISTINCT r.CLAVE, r.CLAVE_BLOQUEO, r.SOLUCION, b.updated AS blocker_updated, u.updated AS blocked_updated,
  CAST(floor(date_diff('microsecond', b.updated, u.updated) / 8.64e10) AS BIGINT) AS lag_days
FROM rows r JOIN status st ON st.CLAVE = r.CLAVE_BLOQUEO
JOIN updates b ON b.CLAVE = r.CLAVE_BLOQUEO JOIN updates u ON u.CLAVE = r.CLAVE
