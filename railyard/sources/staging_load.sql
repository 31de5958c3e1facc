-- Rows kept and rejected per staging table and input.
SELECT section AS table_name, input,
       CAST(count(*) FILTER (WHERE status = 'kept') AS BIGINT) AS kept,
       CAST(count(*) FILTER (WHERE status <> 'kept') AS BIGINT) AS rejected
FROM classified
WHERE section IN (SELECT section FROM declared)
GROUP BY section, input
