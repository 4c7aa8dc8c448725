-- COMENTARIOS_BLOQUEO: comments on blocking issues created in the look-back window.
WITH {export_tables},
blocked AS (SELECT * FROM scoped WHERE ESTADO_AGRUPADO = 'BLOQUEADA'),
found AS (
  SELECT DISTINCT b.CLAVE_DESTINO AS k
  FROM blocking b
  WHERE b.CLAVE_ORIGEN IN (SELECT CLAVE FROM blocked) AND b.CLAVE_DESTINO IN (SELECT CLAVE FROM issues)
)
SELECT CLAVE, created AS FECHA_COMENTARIO, author AS AUTOR_COMENTARIO, body AS COMENTARIO
FROM comments
WHERE CLAVE IN (SELECT k FROM found)
  AND created >= (SELECT as_of FROM params) - INTERVAL 14 DAY
