-- latest ltd by title platform, stated in SQL over the input tables.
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
per_date AS (
    SELECT game_id, platform_id, snapshot_date, max(ltd_global_sales) AS ltd_units, count(DISTINCT source) AS sources
    FROM fct
    WHERE snapshot_date IS NOT NULL
    GROUP BY ALL
),
latest AS (
    SELECT g.title, p.name AS platform_name, d.snapshot_date, d.ltd_units, CAST(d.sources AS BIGINT) AS sources
    FROM per_date d
    JOIN dim_game g ON g.game_id = d.game_id
    JOIN dim_platform p ON p.platform_id IS NOT DISTINCT FROM d.platform_id
    QUALIFY row_number() OVER (PARTITION BY d.game_id, d.platform_id ORDER BY d.snapshot_date DESC) = 1
)
SELECT * FROM latest
