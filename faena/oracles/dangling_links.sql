-- Links of in-scope issues whose target is not listed in the export.
WITH {export_tables}
SELECT issue_pos, link_pos, CLAVE_ORIGEN, RELACION, CLAVE_DESTINO,
  split_part(CLAVE_DESTINO, '-', 1) AS target_project,
  split_part(CLAVE_DESTINO, '-', 1) IN (SELECT key FROM projects) AS known_project
FROM edges WHERE CLAVE_DESTINO NOT IN (SELECT key FROM listings WHERE key IS NOT NULL)
