-- Issue date values that are present but cannot be read as dates.
WITH {export_tables}
SELECT f.issue_pos, 'INICIO' AS field, f.CLAVE, f.INICIO AS raw_value FROM flat f JOIN issues i USING (issue_pos) WHERE f.INICIO IS NOT NULL AND i.INICIO IS NULL
UNION ALL
SELECT f.issue_pos, 'FIN', f.CLAVE, f.FIN FROM flat f JOIN issues i USING (issue_pos) WHERE f.FIN IS NOT NULL AND i.FIN IS NULL
UNION ALL
SELECT f.issue_pos, 'LIMITE', f.CLAVE, f.LIMITE FROM flat f JOIN issues i USING (issue_pos) WHERE f.LIMITE IS NOT NULL AND i.LIMITE IS NULL
UNION ALL
SELECT f.issue_pos, 'CREACION', f.CLAVE, f.CREACION FROM flat f JOIN issues i USING (issue_pos) WHERE f.CREACION IS NOT NULL AND i.CREACION IS NULL
