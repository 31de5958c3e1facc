-- Overall date range and number of services of the feed.
, restrictions AS (
    SELECT file, line_no, TRY_CAST(fields[2] AS BIGINT) AS anfjahr, fields[3] AS code, fields[8] AS kenn,
           TRY_CAST(fields[13] AS BIGINT) AS vbt_von, TRY_CAST(fields[14] AS BIGINT) AS vbt_bis, fields[15] AS vt
    FROM kept WHERE section = 'ServiceRestriction'
),
periods AS (
    SELECT CASE WHEN kenn = 'I' THEN substr(code, 2) ELSE code END AS service_id,
           CAST(make_date(CAST(anfjahr AS INTEGER), 1, 1) + to_months(CAST(vbt_von AS INTEGER)) AS DATE) AS start_date,
           CAST(make_date(CAST(anfjahr AS INTEGER), 1, 1) + to_months(CAST(vbt_bis AS INTEGER)) AS DATE) AS end_date,
           vt,
           CAST(coalesce(len(regexp_extract_all(vt, '[0-9A-Fa-f]{8}')), 0) AS INTEGER) AS n_words
    FROM restrictions
    WHERE (CASE WHEN kenn = 'I' THEN substr(code, 2) ELSE code END) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY CASE WHEN kenn = 'I' THEN substr(code, 2) ELSE code END ORDER BY file DESC, line_no DESC) = 1
)

SELECT min(start_date) AS date_from, max(end_date) AS date_to, CAST(count(service_id) AS BIGINT) AS n FROM periods
