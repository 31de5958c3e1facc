-- Agency table: one row per operating branch, last definition wins.
SELECT fields[2] AS agency_id, fields[3] AS agency_name,
       'http://www.example.com/' AS agency_url, 'Europe/Berlin' AS agency_timezone, 'de' AS agency_lang,
       CAST(NULL AS VARCHAR) AS agency_phone, CAST(NULL AS VARCHAR) AS agency_fare_url
FROM kept
WHERE section = 'OpBranch' AND fields[2] IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY fields[2] ORDER BY file DESC, line_no DESC) = 1
