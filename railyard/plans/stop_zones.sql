-- Fare zone id of every station: its zones in array-index order.
, stations AS (
    SELECT TRY_CAST(fields[1] AS BIGINT) AS auto_key, TRY_CAST(fields[3] AS BIGINT) AS hstnr, fields[39] AS hstname, input
    FROM kept WHERE section = 'Stop' AND TRY_CAST(fields[3] AS BIGINT) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY TRY_CAST(fields[3] AS BIGINT) ORDER BY file DESC, line_no DESC) = 1
)

, zones AS (
    SELECT TRY_CAST(fields[1] AS BIGINT) AS auto_key, input,
           string_agg(fields[3], '' ORDER BY TRY_CAST(fields[2] AS BIGINT)) AS zone_id
    FROM kept WHERE section = 'Stop_tzonen' AND fields[3] IS NOT NULL
    GROUP BY 1, 2
)
SELECT s.hstnr, z.zone_id
FROM stations s LEFT JOIN zones z ON z.auto_key = s.auto_key AND z.input = s.input
