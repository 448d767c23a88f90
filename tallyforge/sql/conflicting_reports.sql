-- conflicting reports, stated in SQL over the input tables.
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
stated AS (
    SELECT DISTINCT game_title, platform_name, snapshot_date, source, global_sales, ltd_global_sales
    FROM silver
    WHERE snapshot_date IS NOT NULL AND platform_name IS NOT NULL
),
disputed AS (
    SELECT game_title, platform_name, snapshot_date
    FROM (SELECT DISTINCT game_title, platform_name, snapshot_date, global_sales, ltd_global_sales FROM stated)
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT s.* FROM stated s JOIN disputed d USING (game_title, platform_name, snapshot_date)
