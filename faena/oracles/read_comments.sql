-- The comment log: each comment once, in its latest version.
WITH {export_tables}
SELECT comment_id, CLAVE, comment_pos, created, author, body FROM comments
