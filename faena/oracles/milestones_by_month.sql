-- Milestones due per project and month, and how many are open.
WITH {export_tables},
m AS (
  SELECT * FROM scoped WHERE SUBTIPO = 'Hito' AND FIN IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY CLAVE ORDER BY issue_pos DESC) = 1
)
SELECT SOLUCION, CAST(date_trunc('month', FIN) AS DATE) AS MES, count(*) AS milestones,
  count(*) FILTER (ESTADO_AGRUPADO <> 'CERRADA') AS open
FROM m GROUP BY SOLUCION, MES
