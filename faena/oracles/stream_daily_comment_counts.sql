-- Final state of the streamed daily counts: every comment once, in its latest version, by project and creation day.
WITH {export_tables}
SELECT split_part(CLAVE, '-', 1) AS SOLUCION, CAST(created AS DATE) AS day, count(*) AS comments
FROM comments WHERE created IS NOT NULL GROUP BY ALL
