-- rejected bronze rows, stated in SQL over the input tables.
SELECT
    *,
    CASE WHEN raw_title IS NULL THEN 'null_title' WHEN raw_title = '' THEN 'empty_title' ELSE 'dash_title' END AS reason
FROM bronze_rows
WHERE raw_title IS NULL OR raw_title IN ('', '-')
