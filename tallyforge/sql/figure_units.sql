-- figure units, stated in SQL over the input tables.
WITH figures AS (
    SELECT DISTINCT figure
    FROM (
        SELECT global_figure AS figure FROM bronze_rows
        UNION ALL SELECT japan_figure FROM bronze_rows
        UNION ALL SELECT outside_japan_figure FROM bronze_rows
        UNION ALL SELECT ltd_global_figure FROM bronze_rows
    )
)
SELECT figure, coalesce(CAST(trunc(try_cast(replace(figure, ',', '') AS DECIMAL(38, 18))) AS BIGINT) * 10000, 0) AS units
FROM figures
