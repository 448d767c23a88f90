-- folder hygiene, stated in SQL over the input tables.
WITH named AS (
    SELECT file_id, regexp_extract(path, '([^/]*)$', 1) AS name, path, byte_length FROM report_files
),
reasons AS (
    SELECT file_id, name,
        CASE
            WHEN NOT (starts_with(path, '/data/reports/inbox/') AND strpos(substr(path, 21), '/') = 0) THEN 'subfolder'
            WHEN NOT ends_with(name, '.pdf') THEN 'not_pdf'
            WHEN (CASE WHEN regexp_full_match(substr(name, 1, 6), '[0-9]{6}') THEN strftime(
        try_strptime((CASE WHEN substr(name, 1, 2) >= '69' THEN '19' ELSE '20' END) || substr(name, 1, 6), '%Y%m%d'),
        '%Y-%m-%d') END) IS NULL THEN 'bad_date'
            WHEN byte_length = 0 THEN 'empty'
        END AS reason
    FROM named
)
SELECT * FROM reasons WHERE reason IS NOT NULL
