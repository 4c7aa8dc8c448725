-- The group of each issue is looked up at the end of each month; closings are entries into CERRADA.
WITH {export_tables}, {issue_history},
past AS (
  SELECT k.SOLUCION, s.*, lag(s.ESTADO_AGRUPADO) OVER (PARTITION BY s.CLAVE ORDER BY s.valid_from) AS before
  FROM stretches s JOIN scoped_keys k USING (CLAVE) WHERE s.valid_from < (SELECT as_of FROM params)
),
months AS (
  SELECT SOLUCION, CAST(unnest(generate_series(date_trunc('month', min(valid_from)),
    date_trunc('month', (SELECT as_of FROM params) - INTERVAL 1 MICROSECOND), INTERVAL 1 MONTH)) AS DATE) AS MES
  FROM past GROUP BY SOLUCION
),
ends AS (
  SELECT SOLUCION, MES, least(MES + INTERVAL 1 MONTH, (SELECT as_of FROM params)) AS finish FROM months
)
SELECT e.SOLUCION, e.MES,
  count(*) FILTER (p.valid_from < finish AND (p.valid_to IS NULL OR p.valid_to >= finish) AND ESTADO_AGRUPADO = 'BACKLOG') AS BACKLOG,
  count(*) FILTER (p.valid_from < finish AND (p.valid_to IS NULL OR p.valid_to >= finish) AND ESTADO_AGRUPADO = 'BLOQUEADA') AS BLOQUEADA,
  count(*) FILTER (p.valid_from < finish AND (p.valid_to IS NULL OR p.valid_to >= finish) AND ESTADO_AGRUPADO = 'CERRADA') AS CERRADA,
  count(*) FILTER (p.valid_from < finish AND (p.valid_to IS NULL OR p.valid_to >= finish) AND ESTADO_AGRUPADO = 'EN_CURSO') AS EN_CURSO,
  count(*) FILTER (p.valid_from >= MES AND p.valid_from < finish AND ESTADO_AGRUPADO = 'CERRADA') AS closed,
  count(*) FILTER (p.valid_from >= MES AND p.valid_from < finish AND before = 'CERRADA') AS reopened
FROM ends e JOIN past p USING (SOLUCION) GROUP BY ALL
