-- file report date, stated in SQL over the input tables.
WITH listed AS (
    SELECT file_id, substr(path, 21) AS source, path, byte_length, modified_at
    FROM report_files
    WHERE starts_with(path, '/data/reports/inbox/')
      AND strpos(substr(path, 21), '/') = 0
      AND ends_with(substr(path, 21), '.pdf')
)
SELECT source, CASE WHEN regexp_full_match(substr(source, 1, 6), '[0-9]{6}') THEN strftime(
        try_strptime((CASE WHEN substr(source, 1, 2) >= '69' THEN '19' ELSE '20' END) || substr(source, 1, 6), '%Y%m%d'),
        '%Y-%m-%d') END AS as_of
FROM listed
