-- Issues closed at as_of, by the month of their last closing.
WITH {export_tables}, {issue_history},
past AS (
  SELECT k.SOLUCION, s.*, first_value(s.valid_from) OVER own AS began, last_value(s.valid_from) OVER own AS closed_at,
    last_value(s.ESTADO_AGRUPADO) OVER own AS last_group
  FROM stretches s JOIN scoped_keys k USING (CLAVE) WHERE s.valid_from < (SELECT as_of FROM params)
  WINDOW own AS (PARTITION BY s.CLAVE ORDER BY s.valid_from ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
),
issues_closed AS (
  SELECT SOLUCION, CLAVE, CAST(date_trunc('month', closed_at) AS DATE) AS MES,
    date_diff('microsecond', any_value(began), closed_at) / 8.64e10 AS lead_days,
    coalesce(sum(date_diff('microsecond', valid_from, valid_to)) FILTER (ESTADO_AGRUPADO = 'BACKLOG'), 0) / 8.64e10 AS backlog,
    coalesce(sum(date_diff('microsecond', valid_from, valid_to)) FILTER (ESTADO_AGRUPADO = 'EN_CURSO'), 0) / 8.64e10 AS progress,
    coalesce(sum(date_diff('microsecond', valid_from, valid_to)) FILTER (ESTADO_AGRUPADO = 'BLOQUEADA'), 0) / 8.64e10 AS blocked
  FROM past WHERE last_group = 'CERRADA' GROUP BY SOLUCION, CLAVE, closed_at
)
SELECT SOLUCION, MES, count(*) AS issues, quantile_disc(lead_days, 0.5) AS median_days, quantile_disc(lead_days, 0.85) AS p85_days,
  avg(backlog) AS backlog_days, avg(progress) AS in_progress_days, avg(blocked) AS blocked_days
FROM issues_closed GROUP BY ALL
