-- Comments in the look-back window on the blocked in-scope issues.
WITH {export_tables}
SELECT comment_id, CLAVE, created AS FECHA_COMENTARIO, author AS AUTOR_COMENTARIO, body AS COMENTARIO
FROM comments
WHERE CLAVE IN (SELECT CLAVE FROM scoped WHERE ESTADO_AGRUPADO = 'BLOQUEADA')
  AND created >= (SELECT as_of FROM params) - INTERVAL 14 DAY
