-- Table-file rows that cannot be loaded, with the reason.
SELECT file, line_no, section, status AS reason, CAST(n_fields AS INTEGER) AS n_fields
FROM classified
WHERE status <> 'kept'
