-- Final state of the streamed last comment: per issue, its greatest-position comment.
WITH {export_tables}
SELECT CLAVE, comment_id, comment_pos, created, author, body FROM comments
QUALIFY row_number() OVER (PARTITION BY CLAVE ORDER BY comment_pos DESC, comment_id DESC) = 1
