-- fiscal year normalization, stated in SQL over the input tables.
SELECT DISTINCT fiscal_year_label AS raw_fiscal_year, replace(fiscal_year_label, 'FY3/20', 'FY') AS fiscal_year
FROM bronze_rows
