-- Comments per author and month, and on how many issues.
WITH {export_tables}
SELECT author, CAST(date_trunc('month', created) AS DATE) AS MES, count(*) AS comments, count(DISTINCT CLAVE) AS issues
FROM comments WHERE created IS NOT NULL GROUP BY author, MES
