-- Exported projects with the name of their optional category.
SELECT id, key, name, project_category.name AS category_name FROM projects
