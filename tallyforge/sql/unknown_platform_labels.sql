-- unknown platform labels, stated in SQL over the input tables.
SELECT platform_label, count(*) AS rows, count(DISTINCT source) AS sources
FROM bronze_rows
WHERE platform_label IS NULL OR platform_label NOT IN (SELECT label FROM platform_labels)
GROUP BY platform_label
