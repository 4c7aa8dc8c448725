-- BLOQUEOS: each blocked in-scope listing with each issue it depends on.
WITH {export_tables},
blocked AS (SELECT * FROM scoped WHERE ESTADO_AGRUPADO = 'BLOQUEADA'),
lookup AS (
  SELECT CLAVE AS CLAVE_BLOQUEO, TITULO AS TITULO_BLOQUEO, DESCRIPCION AS DESCRIPCION_BLOQUEO,
    date_trunc('day', CREACION) AS INICIO_BLOQUEO,
    RESPONSABLE_SERVICIO AS RESPONSABLE_BLOQUEO, TIPO_SERVICIO AS SERVICIO_BLOQUEO
  FROM issues WHERE CLAVE IN (SELECT CLAVE_DESTINO FROM blocking)
),
pairs AS (
  SELECT b.CLAVE_ORIGEN, l.* FROM blocking b JOIN lookup l ON b.CLAVE_DESTINO = l.CLAVE_BLOQUEO
)
SELECT s.SOLUCION, s.CLAVE, s.ESTADO, s.PRIORIDAD, p.CLAVE_BLOQUEO, p.TITULO_BLOQUEO,
  p.DESCRIPCION_BLOQUEO, p.INICIO_BLOQUEO, s.CENTRO, s.HBS_RESTANTES,
  p.RESPONSABLE_BLOQUEO, p.SERVICIO_BLOQUEO,
  CAST((SELECT today FROM params) - CAST(p.INICIO_BLOQUEO AS DATE) AS BIGINT) AS DIAS
FROM blocked s LEFT JOIN pairs p ON s.CLAVE = p.CLAVE_ORIGEN
