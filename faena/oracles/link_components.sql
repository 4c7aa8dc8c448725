-- Clusters of issues connected by links of any kind, labelled by their least key.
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
und AS (
  SELECT a AS u, b AS w FROM all_edges WHERE b IS NOT NULL AND a <> b
  UNION SELECT b, a FROM all_edges WHERE b IS NOT NULL AND a <> b
),
vertices AS (SELECT key AS v FROM listings WHERE key IS NOT NULL UNION SELECT b FROM all_edges WHERE b IS NOT NULL),
walk(v, c) USING KEY (v, c) AS (
  SELECT v, v FROM vertices
  UNION
  SELECT und.w, walk.c FROM walk JOIN und ON walk.v = und.u
  WHERE NOT EXISTS (SELECT 1 FROM recurring.walk x WHERE x.v = und.w AND x.c = walk.c)
),
labels AS (SELECT v, min(c COLLATE "binary") AS component FROM walk GROUP BY v)
SELECT v AS CLAVE, component, count(*) OVER (PARTITION BY component) AS size FROM labels
