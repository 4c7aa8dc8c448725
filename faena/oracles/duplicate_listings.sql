-- Keys listed more than once, and whether all copies carry equal fields.
WITH {export_tables}
SELECT key AS CLAVE, count(*) AS listings, min(issue_pos) AS first_pos, max(issue_pos) AS last_pos,
  count(DISTINCT json(fields)) = 1 AS identical
FROM listings GROUP BY key HAVING count(*) >= 2
