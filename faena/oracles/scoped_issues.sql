-- Typed issues of the projects in the report category.
WITH {export_tables}
SELECT * EXCLUDE (fields) FROM scoped
