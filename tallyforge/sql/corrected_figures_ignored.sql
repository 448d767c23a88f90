-- corrected figures ignored, stated in SQL over the input tables.
SELECT l.*
FROM landed_rows l
WHERE EXISTS (
        SELECT 1 FROM bronze_rows b
        WHERE b.raw_title IS NOT DISTINCT FROM l.raw_title AND b.source IS NOT DISTINCT FROM l.source
          AND b.as_of IS NOT DISTINCT FROM l.as_of)
  AND NOT EXISTS (
        SELECT 1 FROM bronze_rows b
        WHERE b.raw_title IS NOT DISTINCT FROM l.raw_title AND b.source IS NOT DISTINCT FROM l.source
          AND b.as_of IS NOT DISTINCT FROM l.as_of
          AND b.global_figure IS NOT DISTINCT FROM l.global_figure
          AND b.japan_figure IS NOT DISTINCT FROM l.japan_figure
          AND b.outside_japan_figure IS NOT DISTINCT FROM l.outside_japan_figure
          AND b.ltd_global_figure IS NOT DISTINCT FROM l.ltd_global_figure)
