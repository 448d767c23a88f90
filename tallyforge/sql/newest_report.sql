-- newest report, stated in SQL over the input tables.
WITH listed AS (
    SELECT file_id, substr(path, 21) AS source, path, byte_length, modified_at
    FROM report_files
    WHERE starts_with(path, '/data/reports/inbox/')
      AND strpos(substr(path, 21), '/') = 0
      AND ends_with(substr(path, 21), '.pdf')
)
SELECT source, path FROM listed ORDER BY source DESC LIMIT 1
