-- The state of each in-scope issue just before the day before as_of, and just before as_of.
WITH {export_tables}, {issue_history},
all_links AS (
  SELECT s.CLAVE, l.link FROM issues s, unnest(json_extract(s.fields, '$.issuelinks[*]')) AS l(link)
),
dependencies AS (
  SELECT CLAVE AS src, json_extract_string(link, '$.inwardIssue.key') AS dst FROM all_links
  WHERE json_extract_string(link, '$.type.inward') = 'Depende de' AND json_extract_string(link, '$.inwardIssue.key') IS NOT NULL
  UNION
  SELECT CLAVE, json_extract_string(link, '$.outwardIssue.key') FROM all_links
  WHERE json_extract_string(link, '$.type.outward') = 'Depende de' AND json_extract_string(link, '$.outwardIssue.key') IS NOT NULL
),
times AS (SELECT as_of - INTERVAL 1 DAY AS start, as_of AS finish FROM params),
old AS (SELECT h.* FROM history h, times WHERE valid_from < start AND (valid_to IS NULL OR valid_to >= start)),
new AS (SELECT h.* FROM history h, times WHERE valid_from < finish AND (valid_to IS NULL OR valid_to >= finish)),
said AS (SELECT CLAVE, count(*) AS n FROM comments, times WHERE created >= start AND created < finish GROUP BY ALL),
freed AS (
  SELECT d.src AS CLAVE, count(*) AS n FROM dependencies d JOIN new n ON n.CLAVE = d.dst LEFT JOIN old o ON o.CLAVE = d.dst
  WHERE d.src <> d.dst AND n.ESTADO_AGRUPADO = 'CERRADA' AND o.ESTADO_AGRUPADO IS DISTINCT FROM 'CERRADA' GROUP BY ALL
)
SELECT k.CLAVE, k.SOLUCION, o.ESTADO AS ESTADO_ANTES, n.ESTADO, o.RESPONSABLE AS RESPONSABLE_ANTES, n.RESPONSABLE,
  coalesce(s.n, 0) AS COMENTARIOS, coalesce(f.n, 0) AS BLOQUEOS_CERRADOS
FROM scoped_keys k LEFT JOIN old o USING (CLAVE) LEFT JOIN new n USING (CLAVE) LEFT JOIN said s USING (CLAVE) LEFT JOIN freed f USING (CLAVE)
WHERE s.n > 0 OR f.n > 0 OR (o.CLAVE IS NULL AND n.CLAVE IS NOT NULL) OR o.ESTADO IS DISTINCT FROM n.ESTADO
  OR o.RESPONSABLE_ID IS DISTINCT FROM n.RESPONSABLE_ID OR o.RESPONSABLE IS DISTINCT FROM n.RESPONSABLE
