-- One flat text row per listing under the report column names.
WITH {export_tables}
SELECT * EXCLUDE (fields) FROM flat
