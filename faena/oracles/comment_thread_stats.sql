-- Per issue: thread size, authors, first and last creation, and whether creation times go back in list order.
WITH {export_tables},
ordered AS (
  SELECT CLAVE, created < max(created) OVER (PARTITION BY CLAVE ORDER BY comment_pos, created
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS back
  FROM comments WHERE created IS NOT NULL
),
ooo AS (SELECT CLAVE, bool_or(coalesce(back, false)) AS out_of_order FROM ordered GROUP BY CLAVE)
SELECT c.CLAVE, count(*) AS comments, count(DISTINCT c.author) AS authors, min(c.created) AS first_created,
  max(c.created) AS last_created, coalesce(any_value(o.out_of_order), false) AS out_of_order,
  c.CLAVE IN (SELECT key FROM listings WHERE key IS NOT NULL) AS in_export
FROM comments c LEFT JOIN ooo o ON c.CLAVE = o.CLAVE GROUP BY c.CLAVE
