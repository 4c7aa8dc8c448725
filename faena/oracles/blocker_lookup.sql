-- Listings of every issue that some blocking edge targets.
WITH {export_tables}
SELECT issue_pos, CLAVE AS CLAVE_BLOQUEO, TITULO AS TITULO_BLOQUEO, CREACION AS INICIO_BLOQUEO,
  DESCRIPCION AS DESCRIPCION_BLOQUEO, ACTUALIZACION AS ACTUALIZACION_BLOQUEO,
  RESPONSABLE_SERVICIO AS RESPONSABLE_BLOQUEO, TIPO_SERVICIO AS SERVICIO_BLOQUEO
FROM issues WHERE CLAVE IN (SELECT CLAVE_DESTINO FROM blocking)
