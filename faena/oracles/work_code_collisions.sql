-- Site work codes carried by more than one issue.
WITH {export_tables}
SELECT ICLAVE, count(DISTINCT CLAVE) AS issues, list_sort(list(DISTINCT CLAVE)) AS keys
FROM issues WHERE ICLAVE IS NOT NULL GROUP BY ICLAVE HAVING count(DISTINCT CLAVE) >= 2
