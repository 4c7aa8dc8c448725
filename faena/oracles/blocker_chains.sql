-- Every issue a blocked in-scope issue waits on, with its least depth.
WITH RECURSIVE {export_tables},
all_links AS (
  SELECT s.CLAVE, l.pos - 1 AS i, l.link
  FROM issues s, unnest(json_extract(s.fields, '$.issuelinks[*]')) WITH ORDINALITY AS l(link, pos)
),
all_edges AS (
  SELECT CLAVE AS a, json_extract_string(link, '$.type.inward') AS rel, json_extract_string(link, '$.inwardIssue.key') AS b
  FROM all_links WHERE json_extract(link, '$.inwardIssue') IS NOT NULL AND json_type(json_extract(link, '$.inwardIssue')) <> 'NULL'
  UNION ALL
  SELECT CLAVE, json_extract_string(link, '$.type.outward'), json_extract_string(link, '$.outwardIssue.key')
  FROM all_links WHERE json_extract(link, '$.outwardIssue') IS NOT NULL AND json_type(json_extract(link, '$.outwardIssue')) <> 'NULL'
),
dep AS (SELECT DISTINCT a AS src, b AS dst FROM all_edges WHERE rel = 'Depende de' AND b IS NOT NULL),
r(start, node, depth) USING KEY (start, node) AS (
  SELECT s.start, d.dst, 1 FROM (SELECT DISTINCT CLAVE AS start FROM scoped WHERE ESTADO_AGRUPADO = 'BLOQUEADA') s JOIN dep d ON s.start = d.src WHERE d.dst <> s.start
  UNION
  SELECT r.start, d.dst, r.depth + 1 FROM r JOIN dep d ON r.node = d.src
  WHERE d.dst <> r.start AND NOT EXISTS (SELECT 1 FROM recurring.r x WHERE x.start = r.start AND x.node = d.dst)
)
SELECT start AS CLAVE, node AS CLAVE_BLOQUEO, CAST(depth AS INTEGER) AS depth,
  node IN (SELECT key FROM listings WHERE key IS NOT NULL) AS in_export
FROM r
