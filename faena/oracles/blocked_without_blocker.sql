-- Blocked in-scope issues for which no blocking issue was found in the export.
WITH {export_tables},
blocked AS (SELECT DISTINCT CLAVE, SOLUCION FROM scoped WHERE ESTADO_AGRUPADO = 'BLOQUEADA'),
found AS (
  SELECT DISTINCT b.CLAVE_ORIGEN AS CLAVE FROM blocking b WHERE b.CLAVE_DESTINO IN (SELECT CLAVE FROM issues)
)
SELECT k.CLAVE, k.SOLUCION,
  (SELECT count(*) FROM blocking b WHERE b.CLAVE_ORIGEN = k.CLAVE) AS lost_edges
FROM blocked k WHERE k.CLAVE NOT IN (SELECT CLAVE FROM found)
