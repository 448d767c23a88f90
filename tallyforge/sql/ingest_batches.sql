-- ingest batches, stated in SQL over the input tables.
SELECT ingested_at, count(*) AS rows, count(DISTINCT source) AS sources, min(as_of) AS min_as_of, max(as_of) AS max_as_of
FROM bronze_rows
GROUP BY ingested_at
