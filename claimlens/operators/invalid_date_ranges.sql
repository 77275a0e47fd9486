-- uses: products_dated
SELECT CAST(COUNT(CASE WHEN effective_date IS NULL OR (end_date IS NOT NULL AND end_date < effective_date) THEN 1 END) AS BIGINT)
       AS invalid_date_ranges
FROM products_dated
