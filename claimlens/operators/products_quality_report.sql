-- uses: version_overlap_flags
SELECT CAST(COUNT(*) AS BIGINT) AS row_count,
       (SELECT CAST(COUNT(CASE WHEN n > 1 THEN 1 END) AS BIGINT)
          FROM (SELECT COUNT(*) AS n FROM products GROUP BY product_code, version)) AS duplicate_product_versions,
       CAST(COUNT(CASE WHEN effective_date IS NULL OR (end_date IS NOT NULL AND end_date < effective_date) THEN 1 END) AS BIGINT)
           AS invalid_date_ranges,
       CAST(COUNT(CASE WHEN neighbour_overlap THEN 1 END) AS BIGINT) AS overlapping_product_versions,
       (SELECT CAST(COUNT(CASE WHEN cv IS NOT NULL AND cv <> 1 THEN 1 END) AS BIGINT)
          FROM (SELECT SUM(CAST(is_current AS INTEGER)) AS cv FROM products GROUP BY product_code))
           AS products_with_invalid_current_version_count
FROM version_overlap_flags
