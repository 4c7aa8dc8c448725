-- Listings assigned to two or more centres.
WITH {export_tables},
c AS (
  SELECT issue_pos, CLAVE, CENTRO, json_extract(fields, '$.customfield_16301') AS v FROM flat
)
SELECT issue_pos, CLAVE, CENTRO,
  CAST(len(list_filter(json_extract(v, '$[*]'), lambda x: json_type(x) <> 'NULL')) AS BIGINT) AS centres
FROM c WHERE json_type(v) = 'ARRAY' AND len(list_filter(json_extract(v, '$[*]'), lambda x: json_type(x) <> 'NULL')) >= 2
