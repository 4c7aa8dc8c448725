-- One row per key: its newest listing (latest update, then greatest position).
WITH {export_tables},
typed AS (
  SELECT CLAVE, issue_pos, CASE WHEN regexp_full_match(ACTUALIZACION, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?') THEN coalesce(timezone('UTC', try_strptime(ACTUALIZACION, '%Y-%m-%dT%H:%M:%S.%g%z')), timezone('UTC', try_strptime(ACTUALIZACION, '%Y-%m-%dT%H:%M:%S%z')), try_strptime(ACTUALIZACION, '%Y-%m-%dT%H:%M:%S.%g'), try_strptime(ACTUALIZACION, '%Y-%m-%dT%H:%M:%S'), try_strptime(ACTUALIZACION, '%Y-%m-%dT%H:%M'), try_strptime(ACTUALIZACION, '%Y-%m-%d')) END AS updated, ESTADO, ESTADO_AGRUPADO, HBS_ESTIMADAS, HBS_RESTANTES
  FROM issues
),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY CLAVE) AS listings,
    row_number() OVER (PARTITION BY CLAVE ORDER BY updated DESC NULLS LAST, issue_pos DESC) AS rn
  FROM typed
)
SELECT CLAVE, issue_pos, updated, ESTADO, ESTADO_AGRUPADO, HBS_ESTIMADAS, HBS_RESTANTES, listings
FROM ranked WHERE rn = 1
