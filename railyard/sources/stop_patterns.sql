-- FW records decoded into ordered station lists.
WITH lines AS (
    SELECT file, line_no, regexp_replace(text, '\r$', '') AS text FROM line_file_lines
)
, fw AS (
    SELECT file, line_no,
           TRY_CAST(nullif(regexp_extract(text, '^FW([0-9]*)([HR])(.*)$', 1), '') AS INTEGER) AS n,
           regexp_extract(text, '^FW([0-9]*)([HR])(.*)$', 2) AS direction,
           regexp_extract(text, '^FW([0-9]*)([HR])(.*)$', 3) AS payload
    FROM lines WHERE regexp_matches(text, '^FW([0-9]*)([HR])(.*)$')
),
valid AS (
    SELECT *, length(payload) // n AS width FROM fw
    WHERE n > 0 AND length(payload) >= n AND length(payload) % n = 0
)
SELECT file, line_no, direction, CAST(pos AS INTEGER) AS pos,
       ltrim(substr(payload, pos * width + 1, width), '0') AS station_id
FROM valid, range(0, n) AS r(pos)
