-- Field ids with display name, report column and whether the export asks for them.
SELECT id, name,
  CASE name WHEN 'Centros de implantación' THEN 'CENTRO' WHEN 'Key' THEN 'CLAVE' WHEN 'Summary' THEN 'TITULO'
    WHEN 'Descripción' THEN 'DESCRIPCION' WHEN 'Fecha Inicio' THEN 'INICIO' WHEN 'Fecha Fin' THEN 'FIN'
    WHEN 'Fecha de Actualización' THEN 'ACTUALIZACION' WHEN 'Issue Type' THEN 'TIPO' WHEN 'Tipo de Tarea' THEN 'SUBTIPO'
    WHEN 'Status' THEN 'ESTADO' WHEN 'Estimadas' THEN 'HBS_ESTIMADAS' WHEN 'Restantes' THEN 'HBS_RESTANTES'
    WHEN '(R) Responsable' THEN 'RESPONSABLE_SERVICIO' WHEN 'Tipo de servicio' THEN 'TIPO_SERVICIO'
    WHEN 'Agrupadores' THEN 'AGRUPADOR' WHEN 'Fecha límite' THEN 'LIMITE'
    WHEN 'Justificación de la fecha límite' THEN 'JUSTIFICACION_LIMITE' WHEN 'Prioridad' THEN 'PRIORIDAD' END AS column_name,
  id IN ('key', 'summary', 'status', 'issuetype', 'description', 'created', 'resolved', 'updated',
    'timeoriginalestimate', 'timeestimate', 'issuelinks', 'priority', 'customfield_16301', 'customfield_10601',
    'customfield_10602', 'customfield_12001', 'customfield_12302', 'customfield_12303', 'customfield_16100',
    'customfield_16000', 'customfield_16002', 'customfield_12742', 'customfield_16104') AS requested
FROM field_catalog
