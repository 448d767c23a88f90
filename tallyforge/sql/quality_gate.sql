-- quality gate, stated in SQL over the input tables.
WITH silver AS (
    SELECT
        array_to_string(
            list_transform(
                list_filter(
                    regexp_split_to_array(
                        regexp_replace(
                            replace(replace(replace(lower(raw_title), chr(8217), ''''), chr(700), ''''), chr(8211), ''),
                            '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*/[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*',
                            ' / ',
                            'g'
                        ),
                        '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'
                    ),
                    lambda x: x <> ''
                ),
                lambda w: upper(w[1]) || w[2:]
            ),
            ' '
        ) AS game_title,
        platform_label AS platform_name,
        replace(fiscal_year_label, 'FY3/20', 'FY') AS fiscal_year,
        CASE WHEN regexp_full_match(as_of, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(as_of AS DATE) END AS snapshot_date,
        coalesce(CAST(trunc(try_cast(replace(global_figure, ',', '') AS DECIMAL(38, 18))) AS BIGINT) * 10000, 0) AS global_sales,
        coalesce(CAST(trunc(try_cast(replace(japan_figure, ',', '') AS DECIMAL(38, 18))) AS BIGINT) * 10000, 0) AS japan_sales,
        coalesce(CAST(trunc(try_cast(replace(outside_japan_figure, ',', '') AS DECIMAL(38, 18))) AS BIGINT) * 10000, 0) AS outside_japan_sales,
        coalesce(CAST(trunc(try_cast(replace(ltd_global_figure, ',', '') AS DECIMAL(38, 18))) AS BIGINT) * 10000, 0) AS ltd_global_sales,
        source
    FROM bronze_rows
    WHERE raw_title IS NOT NULL AND raw_title NOT IN ('', '-')
),
fct AS (
    SELECT
        md5(game_title || platform_name || strftime(snapshot_date, '%Y-%m-%d 00:00:00')) AS sale_id,
        md5(game_title) AS game_id,
        md5(platform_name) AS platform_id,
        snapshot_date,
        fiscal_year,
        global_sales,
        japan_sales,
        outside_japan_sales,
        ltd_global_sales,
        source
    FROM silver
),
dim_game AS (SELECT DISTINCT md5(game_title) AS game_id, game_title AS title FROM silver),
dim_platform AS (SELECT DISTINCT md5(platform_name) AS platform_id, platform_name AS name FROM silver),
results AS (
    SELECT 'dim_game' AS model, 'game_id' AS column_name, 'unique' AS rule,
        (SELECT count(*) FROM (SELECT game_id FROM dim_game WHERE game_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
    UNION ALL SELECT 'dim_game', 'title', 'unique',
        (SELECT count(*) FROM (SELECT title FROM dim_game WHERE title IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'dim_platform', 'platform_id', 'unique',
        (SELECT count(*) FROM (SELECT platform_id FROM dim_platform WHERE platform_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'dim_platform', 'name', 'unique',
        (SELECT count(*) FROM (SELECT name FROM dim_platform WHERE name IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'fct_sales', 'sale_id', 'unique',
        (SELECT count(*) FROM (SELECT sale_id FROM fct WHERE sale_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'dim_game', 'game_id', 'not_null', (SELECT count(*) FROM dim_game WHERE game_id IS NULL)
    UNION ALL SELECT 'dim_platform', 'platform_id', 'not_null', (SELECT count(*) FROM dim_platform WHERE platform_id IS NULL)
    UNION ALL SELECT 'fct_sales', 'sale_id', 'not_null', (SELECT count(*) FROM fct WHERE sale_id IS NULL)
    UNION ALL SELECT 'fct_sales', 'game_id', 'not_null', (SELECT count(*) FROM fct WHERE game_id IS NULL)
    UNION ALL SELECT 'fct_sales', 'platform_id', 'not_null', (SELECT count(*) FROM fct WHERE platform_id IS NULL)
    UNION ALL SELECT 'fct_sales', 'snapshot_date', 'not_null', (SELECT count(*) FROM fct WHERE snapshot_date IS NULL)
    UNION ALL SELECT 'fct_sales', 'global_sales', 'not_null', (SELECT count(*) FROM fct WHERE global_sales IS NULL)
    UNION ALL SELECT 'fct_sales', 'game_id', 'relationships',
        (SELECT count(*) FROM fct f WHERE f.game_id IS NOT NULL AND f.game_id NOT IN (SELECT game_id FROM dim_game WHERE game_id IS NOT NULL))
    UNION ALL SELECT 'fct_sales', 'platform_id', 'relationships',
        (SELECT count(*) FROM fct f WHERE f.platform_id IS NOT NULL
            AND f.platform_id NOT IN (SELECT platform_id FROM dim_platform WHERE platform_id IS NOT NULL))
)
SELECT model, column_name, rule, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM results
