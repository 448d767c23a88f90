-- snapshot date parse, stated in SQL over the input tables.
WITH dates AS (
    SELECT DISTINCT as_of,
        CASE WHEN regexp_full_match(as_of, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(as_of AS DATE) END AS snapshot_date
    FROM bronze_rows
)
SELECT as_of, snapshot_date, strftime(snapshot_date, '%Y-%m-%d 00:00:00') AS snapshot_text FROM dates
