-- late reports, stated in SQL over the input tables.
WITH reports AS (
    SELECT source, try_cast(as_of AS DATE) AS as_of, min(ingested_at) AS first_ingested, count(*) AS rows
    FROM bronze_rows
    WHERE regexp_full_match(as_of, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(as_of AS DATE) IS NOT NULL
    GROUP BY 1, 2
)
SELECT source, as_of, first_ingested, CAST(date_diff('day', as_of, CAST(timezone('UTC', first_ingested) AS DATE)) AS INTEGER) AS lag_days, rows
FROM reports
WHERE date_diff('day', as_of, CAST(timezone('UTC', first_ingested) AS DATE)) > 30
