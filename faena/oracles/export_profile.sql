-- Size and scope of the export per project.
WITH {export_tables}
SELECT SOLUCION, count(*) AS listings, count(DISTINCT CLAVE) AS issues,
  coalesce(sum(HBS_ESTIMADAS), 0) AS estimated_hours,
  SOLUCION IN (SELECT key FROM scope) AS in_scope,
  SOLUCION IN (SELECT key FROM projects) AS known
FROM issues GROUP BY SOLUCION
