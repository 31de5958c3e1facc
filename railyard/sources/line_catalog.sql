-- Active line variants of the catalog, one row per line.
, catalog AS (
    SELECT file, line_no, fields[2] AS uvz, fields[3] AS lierg, fields[4] AS kbez,
           regexp_replace(fields[6], '\s+$', '') AS short_name, fields[8] AS aktiv,
           regexp_replace(fields[22], '\s+$', '') AS long_text
    FROM kept WHERE section = 'TabelleLnrlit' AND fields[3] IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fields[3] ORDER BY file DESC, line_no DESC) = 1
),
active AS (
    SELECT *, regexp_replace(lierg, '^(\S*)\s', '\1_') AS line_key FROM catalog WHERE aktiv = 'Y'
)
SELECT lierg, line_key, substr(lierg, 1, 2) AS agency_id,
       substr(lierg, 1, 2) || '-' || short_name AS route_id,
       short_name,
       CASE WHEN long_text = '' OR long_text = short_name THEN NULL ELSE long_text END AS long_name,
       uvz || '/' || line_key || '.' || kbez AS file,
       coalesce(uvz || '/' || line_key || '.' || kbez IN (SELECT DISTINCT file FROM line_file_lines), false) AS has_file
FROM active
