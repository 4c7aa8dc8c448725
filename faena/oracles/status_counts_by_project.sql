-- In-scope issues per project, type and status group, each issue by its last listing.
WITH {export_tables},
latest AS (SELECT * FROM scoped QUALIFY row_number() OVER (PARTITION BY CLAVE ORDER BY issue_pos DESC) = 1)
SELECT SOLUCION, TIPO, ESTADO_AGRUPADO, count(*) AS issues,
  coalesce(sum(HBS_ESTIMADAS), 0) AS estimated_hours, coalesce(sum(HBS_RESTANTES), 0) AS remaining_hours
FROM latest GROUP BY SOLUCION, TIPO, ESTADO_AGRUPADO
