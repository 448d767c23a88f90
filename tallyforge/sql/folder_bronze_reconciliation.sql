-- folder bronze reconciliation, stated in SQL over the input tables.
WITH listed AS (
    SELECT file_id, substr(path, 21) AS source, path, byte_length, modified_at
    FROM report_files
    WHERE starts_with(path, '/data/reports/inbox/')
      AND strpos(substr(path, 21), '/') = 0
      AND ends_with(substr(path, 21), '.pdf')
),
folder AS (SELECT DISTINCT source FROM listed),
stored AS (SELECT source, count(*) AS n FROM bronze_rows GROUP BY source)
SELECT
    coalesce(f.source, s.source) AS source,
    CASE WHEN f.source IS NOT NULL AND s.source IS NOT NULL THEN 'both'
         WHEN f.source IS NOT NULL THEN 'folder_only' ELSE 'bronze_only' END AS status,
    coalesce(s.n, 0) AS bronze_rows
FROM folder f FULL OUTER JOIN stored s ON f.source = s.source
