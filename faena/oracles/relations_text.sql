-- One relations summary per in-scope issue with links.
WITH {export_tables},
per_rel AS (
  SELECT CLAVE_ORIGEN, RELACION, string_agg(CLAVE_DESTINO, ', ' ORDER BY issue_pos, link_pos) AS targets
  FROM edges GROUP BY CLAVE_ORIGEN, RELACION
)
SELECT CLAVE_ORIGEN AS CLAVE, string_agg(RELACION || ': ' || targets, '; ' ORDER BY RELACION COLLATE "binary") AS RELACIONES
FROM per_rel GROUP BY CLAVE_ORIGEN
