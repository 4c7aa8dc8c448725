-- Open in-scope issues whose deadline has passed or falls before their planned end.
WITH {export_tables},
r AS (
  SELECT *, CASE WHEN CAST(LIMITE AS DATE) < (SELECT today FROM params) THEN 'overdue'
                 WHEN FIN IS NOT NULL AND CAST(FIN AS DATE) > CAST(LIMITE AS DATE) THEN 'after_plan' END AS risk
  FROM scoped WHERE LIMITE IS NOT NULL AND ESTADO_AGRUPADO <> 'CERRADA'
)
SELECT issue_pos, CLAVE, SOLUCION, LIMITE, FIN, JUSTIFICACION_LIMITE, risk,
  CAST(CAST(LIMITE AS DATE) - greatest((SELECT today FROM params), coalesce(CAST(FIN AS DATE), (SELECT today FROM params))) AS BIGINT) AS slack_days
FROM r WHERE risk IS NOT NULL
