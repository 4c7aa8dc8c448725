-- In-scope issues whose phase token is not one of the eight phases.
WITH {export_tables}
SELECT issue_pos, CLAVE, FASE,
  upper(regexp_replace(FASE, '^\s+|\s+$', '', 'g')) IN ('APS', 'RP', 'PRE', 'IMP', 'ARR', 'CON', 'EXT', 'PN3') AS case_only
FROM scoped WHERE FASE IS NOT NULL AND FASE NOT IN ('APS', 'RP', 'PRE', 'IMP', 'ARR', 'CON', 'EXT', 'PN3')
