-- Every export file with family, input name, line count and load flag.
WITH per_file AS (
    SELECT 'export_lines' AS source_table, file, count(*) AS n FROM export_lines GROUP BY file
    UNION ALL
    SELECT 'line_file_lines' AS source_table, file, count(*) AS n FROM line_file_lines GROUP BY file
),
labelled AS (
    SELECT source_table, file, n,
           CASE WHEN source_table = 'line_file_lines' THEN 'line'
                WHEN starts_with(file, 'haltestellen') AND NOT contains(file, 'format32') THEN 'stops'
                WHEN starts_with(file, 'vbesch.') THEN 'restrictions'
                WHEN file = 'bzw' THEN 'branches'
                WHEN starts_with(file, 'anschlb.') THEN 'transfers'
                WHEN file = 'lin/lnrlit' THEN 'catalog'
                ELSE 'other' END AS family
    FROM per_file
)
SELECT source_table, file, family,
       CASE WHEN contains(file, '.') THEN regexp_extract(file, '\.([^.]*)$', 1) ELSE file END AS input,
       CAST(n AS BIGINT) AS n_lines, family <> 'other' AS loaded
FROM labelled
