-- Edges meaning the origin depends on the target.
WITH {export_tables}
SELECT issue_pos, link_pos, CLAVE_ORIGEN, RELACION, CLAVE_DESTINO FROM blocking
