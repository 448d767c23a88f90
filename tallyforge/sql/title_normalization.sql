-- title normalization, stated in SQL over the input tables.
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
        ) AS title,
        raw_title
    FROM (SELECT DISTINCT raw_title FROM bronze_rows)
    WHERE raw_title IS NOT NULL
)
SELECT raw_title, title FROM silver
