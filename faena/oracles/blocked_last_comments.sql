-- Last listed comment of every blocked in-scope issue.
WITH {export_tables},
k AS (SELECT DISTINCT CLAVE FROM scoped WHERE ESTADO_AGRUPADO = 'BLOQUEADA'),
last AS (
  SELECT * FROM comments WHERE CLAVE IN (SELECT CLAVE FROM k)
  QUALIFY row_number() OVER (PARTITION BY CLAVE ORDER BY comment_pos DESC, comment_id DESC) = 1
)
SELECT k.CLAVE, l.created AS FECHA_ULTIMO_COMENTARIO, l.author AS AUTOR_ULTIMO_COMENTARIO, l.body AS ULTIMO_COMENTARIO
FROM k LEFT JOIN last l ON k.CLAVE = l.CLAVE
