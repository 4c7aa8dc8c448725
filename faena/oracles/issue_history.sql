-- Status and responsible of every issue, and from when to when.
WITH {export_tables}, {issue_history}
SELECT CLAVE, valid_from, valid_to, ESTADO, ESTADO_AGRUPADO, RESPONSABLE_ID, RESPONSABLE FROM history
