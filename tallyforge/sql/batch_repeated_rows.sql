-- batch repeated rows, stated in SQL over the input tables.
SELECT *, count(*) AS copies
FROM landed_rows
GROUP BY ALL
HAVING count(*) > 1
