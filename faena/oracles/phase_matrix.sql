-- FASES: estimated hours per project and centre, by phase and availability bucket.
WITH {export_tables},
rows AS (
  SELECT SOLUCION, CENTRO, FASE, coalesce(HBS_ESTIMADAS, 0) AS h,
    CASE WHEN ESTADO_AGRUPADO IN ('BACKLOG', 'EN_CURSO') THEN 'DISP'
         WHEN ESTADO_AGRUPADO = 'BLOQUEADA' THEN 'BLK' ELSE 'CERR' END AS b
  FROM scoped WHERE TIPO = 'Tarea general' AND CENTRO IS NOT NULL AND FASE IS NOT NULL
)
SELECT SOLUCION || CENTRO AS ID, SOLUCION, CENTRO,
  CAST(trunc(round(coalesce(sum(h) FILTER (b = 'DISP' AND FASE = 'APS'), 0), 6)) AS BIGINT) AS APS_DISP,
  CAST(trunc(round(coalesce(sum(h) FILTER (b = 'DISP' AND FASE = 'RP'), 0), 6)) AS BIGINT) AS RP_DISP,
  CAST(trunc(round(coalesce(sum(h) FILTER (b = 'DISP' AND FASE = 'PRE'), 0), 6)) AS BIGINT) AS PRE_DISP,
  CAST(trunc(round(coalesce(sum(h) FILTER (b = 'DISP' AND FASE = 'IMP'), 0), 6)) AS BIGINT) AS IMP_DISP,
  CAST(trunc(round(coalesce(sum(h) FILTER (b = 'DISP' AND FASE = 'ARR'), 0), 6)) AS BIGINT) AS ARR_DISP,
  CAST(trunc(round(coalesce(sum(h) FILTER (b = 'DISP' AND FASE = 'CON'), 0), 6)) AS BIGINT) AS CON_DISP,
  CAST(trunc(round(coalesce(sum(h) FILTER (b = 'DISP' AND FASE = 'EXT'), 0), 6)) AS BIGINT) AS EXT_DISP,
  CAST(trunc(round(coalesce(sum(h) FILTER (b = 'DISP' AND FASE = 'PN3'), 0), 6)) AS BIGINT) AS PN3_DISP,
  CAST(trunc(round(coalesce(sum(h) FILTER (b = 'BLK' AND FASE = 'APS'), 0), 6)) AS BIGINT) AS APS_BLK,
  CAST(trunc(round(coalesce(sum(h) FILTER (b = 'BLK' AND FASE = 'RP'), 0), 6)) AS BIGINT) AS RP_BLK,
  CAST(trunc(round(coalesce(sum(h) FILTER (b = 'BLK' AND FASE = 'PRE'), 0), 6)) AS BIGINT) AS PRE_BLK,
  CAST(trunc(round(coalesce(sum(h) FILTER (b = 'BLK' AND FASE = 'IMP'), 0), 6)) AS BIGINT) AS IMP_BLK,
  CAST(trunc(round(coalesce(sum(h) FILTER (b = 'BLK' AND FASE = 'ARR'), 0), 6)) AS BIGINT) AS ARR_BLK,
  CAST(trunc(round(coalesce(sum(h) FILTER (b = 'BLK' AND FASE = 'CON'), 0), 6)) AS BIGINT) AS CON_BLK,
  CAST(trunc(round(coalesce(sum(h) FILTER (b = 'BLK' AND FASE = 'EXT'), 0), 6)) AS BIGINT) AS EXT_BLK,
  CAST(trunc(round(coalesce(sum(h) FILTER (b = 'BLK' AND FASE = 'PN3'), 0), 6)) AS BIGINT) AS PN3_BLK,
  CAST(trunc(round(coalesce(sum(h) FILTER (b = 'CERR' AND FASE = 'APS'), 0), 6)) AS BIGINT) AS APS_CERR,
  CAST(trunc(round(coalesce(sum(h) FILTER (b = 'CERR' AND FASE = 'RP'), 0), 6)) AS BIGINT) AS RP_CERR,
  CAST(trunc(round(coalesce(sum(h) FILTER (b = 'CERR' AND FASE = 'PRE'), 0), 6)) AS BIGINT) AS PRE_CERR,
  CAST(trunc(round(coalesce(sum(h) FILTER (b = 'CERR' AND FASE = 'IMP'), 0), 6)) AS BIGINT) AS IMP_CERR,
  CAST(trunc(round(coalesce(sum(h) FILTER (b = 'CERR' AND FASE = 'ARR'), 0), 6)) AS BIGINT) AS ARR_CERR,
  CAST(trunc(round(coalesce(sum(h) FILTER (b = 'CERR' AND FASE = 'CON'), 0), 6)) AS BIGINT) AS CON_CERR,
  CAST(trunc(round(coalesce(sum(h) FILTER (b = 'CERR' AND FASE = 'EXT'), 0), 6)) AS BIGINT) AS EXT_CERR,
  CAST(trunc(round(coalesce(sum(h) FILTER (b = 'CERR' AND FASE = 'PN3'), 0), 6)) AS BIGINT) AS PN3_CERR
FROM rows GROUP BY SOLUCION, CENTRO
HAVING count(*) FILTER (b = 'DISP') > 0
