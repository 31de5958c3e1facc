-- Name of every station, falling back to its first alternative name.
, stations AS (
    SELECT TRY_CAST(fields[1] AS BIGINT) AS auto_key, TRY_CAST(fields[3] AS BIGINT) AS hstnr, fields[39] AS hstname, input
    FROM kept WHERE section = 'Stop' AND TRY_CAST(fields[3] AS BIGINT) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY TRY_CAST(fields[3] AS BIGINT) ORDER BY file DESC, line_no DESC) = 1
)

, alternatives AS (
    SELECT TRY_CAST(fields[1] AS BIGINT) AS auto_key, input, TRY_CAST(fields[2] AS BIGINT) AS arr_idx, fields[5] AS hstohne
    FROM kept WHERE section = 'Stop_bzn' AND fields[5] IS NOT NULL
),
first_alternative AS (
    SELECT auto_key, input, arg_min(hstohne, arr_idx) AS hstohne FROM alternatives GROUP BY auto_key, input
)
SELECT s.hstnr, coalesce(nullif(s.hstname, ''), a.hstohne) AS stop_name
FROM stations s LEFT JOIN first_alternative a ON a.auto_key = s.auto_key AND a.input = s.input
