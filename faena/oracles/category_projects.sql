-- Projects of the report category.
SELECT id, key, name FROM projects WHERE project_category.name = 'PROYECTOS AREA IMPLANTACIONES'
