-- Rows of the loaded table files, split into fields, that fit their section.
WITH loaded AS (
    SELECT file, line_no, regexp_replace(text, '\r$', '') AS text
    FROM export_lines
    WHERE (starts_with(file, 'haltestellen') AND NOT contains(file, 'format32'))
       OR starts_with(file, 'vbesch.') OR file = 'bzw' OR starts_with(file, 'anschlb.') OR file = 'lin/lnrlit'
),
headers AS (
    SELECT file, line_no AS header_line, regexp_replace(substr(text, 5), '\s+$', '') AS section
    FROM loaded WHERE starts_with(text, 'tbl;')
),
records AS (
    SELECT r.file, r.line_no,
           CASE WHEN contains(r.file, '.') THEN regexp_extract(r.file, '\.([^.]*)$', 1) ELSE r.file END AS input,
           (SELECT h.section FROM headers h
             WHERE h.file = r.file AND h.header_line < r.line_no
             ORDER BY h.header_line DESC LIMIT 1) AS section,
           list_transform(
               regexp_extract_all(';' || substr(r.text, 5), ';("[^"]*"|[^;]*)', 1),
               lambda f: nullif(regexp_replace(f, '^"(.*)"$', '\1'), '')
           ) AS fields
    FROM loaded r WHERE starts_with(r.text, 'rec;')
),
declared(section, n) AS (
    VALUES ('OpBranch', 13), ('Stop', 64), ('Stop_bzn', 12), ('Stop_hst_koord', 11), ('Stop_tzonen', 3),
           ('Stop_hst_steig', 37), ('StopPlatformKoord', 11), ('TabelleLnrlit', 23), ('ServiceRestriction', 16),
           ('TransferProtection', 22)
),
classified AS (
    SELECT r.*, len(r.fields) AS n_fields,
           CASE WHEN r.section IS NULL THEN 'no_section'
                WHEN d.n IS NULL THEN 'unknown_table'
                WHEN len(r.fields) <> d.n THEN 'field_count'
                ELSE 'kept' END AS status
    FROM records r LEFT JOIN declared d ON d.section = r.section
),
kept AS (SELECT * FROM classified WHERE status = 'kept')
