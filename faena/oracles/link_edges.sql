-- Directed, labelled link edges of the in-scope listings.
WITH {export_tables}
SELECT issue_pos, link_pos, CLAVE_ORIGEN, RELACION, CLAVE_DESTINO FROM edges
