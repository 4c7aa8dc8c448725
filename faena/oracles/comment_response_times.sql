-- Replies are comments by someone other than the responsible of the period that holds them.
WITH {export_tables}, {issue_history},
since AS (
  SELECT b.CLAVE, b.SOLUCION, max(s.valid_from) AS blocked_at
  FROM (SELECT DISTINCT CLAVE, SOLUCION FROM scoped WHERE ESTADO_AGRUPADO = 'BLOQUEADA') b
  LEFT JOIN stretches s ON s.CLAVE = b.CLAVE AND s.ESTADO_AGRUPADO = 'BLOQUEADA' GROUP BY ALL
),
written AS (
  SELECT c.CLAVE, c.created, arg_max(r.author.account_id, r.exported_at) AS account_id
  FROM comments c JOIN issue_comments r
    ON r.comment_id = c.comment_id AND r.issue_key = c.CLAVE AND r.body IS NOT DISTINCT FROM c.body AND r.created IS NOT DISTINCT FROM c.raw_created
  GROUP BY c.comment_id, c.CLAVE, c.created
),
replies AS (
  SELECT s.CLAVE, min(w.created) AS first_reply
  FROM since s JOIN written w ON w.CLAVE = s.CLAVE AND w.created >= s.blocked_at AND w.account_id IS NOT NULL
  JOIN history h ON h.CLAVE = w.CLAVE AND h.valid_from <= w.created AND (h.valid_to IS NULL OR w.created < h.valid_to)
  WHERE w.account_id IS DISTINCT FROM h.RESPONSABLE_ID GROUP BY ALL
)
SELECT CLAVE, SOLUCION, blocked_at, first_reply, date_diff('microsecond', blocked_at, first_reply) / 3.6e9 AS hours
FROM since LEFT JOIN replies USING (CLAVE)
