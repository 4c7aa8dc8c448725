-- How often and how long each in-scope issue was blocked before as_of, as text.
WITH {export_tables}, {issue_history},
blocked AS (
  SELECT k.SOLUCION, k.CLAVE, s.valid_to IS NULL OR s.valid_to >= p.as_of AS now_blocked,
    date_diff('microsecond', s.valid_from, least(coalesce(s.valid_to, p.as_of), p.as_of)) AS us
  FROM stretches s JOIN scoped_keys k USING (CLAVE), params p
  WHERE s.ESTADO_AGRUPADO = 'BLOQUEADA' AND s.valid_from < p.as_of
),
totals AS (
  SELECT SOLUCION, CLAVE, count(*) AS n, CAST(sum(us) AS BIGINT) AS total, max(us) AS longest, bool_or(now_blocked) AS now_blocked
  FROM blocked GROUP BY ALL
)
SELECT SOLUCION, CLAVE, CAST(n AS VARCHAR) AS VECES,
  format('{} days {:02d}:{:02d}:{:02d}', total // 86400000000, total // 3600000000 % 24, total // 60000000 % 60, total // 1000000 % 60)
    || CASE WHEN total % 1000000 > 0 THEN format('.{:06d}', total % 1000000) ELSE '' END AS TIEMPO_BLOQUEADA,
  format('{} days {:02d}:{:02d}:{:02d}', longest // 86400000000, longest // 3600000000 % 24, longest // 60000000 % 60, longest // 1000000 % 60)
    || CASE WHEN longest % 1000000 > 0 THEN format('.{:06d}', longest % 1000000) ELSE '' END AS MAYOR_BLOQUEO,
  upper(CAST(now_blocked AS VARCHAR)) AS BLOQUEADA_AHORA
FROM totals
