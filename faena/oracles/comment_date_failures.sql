-- Comments whose creation time cannot be read.
WITH {export_tables}
SELECT comment_id, CLAVE, raw_created FROM comments WHERE created IS NULL
