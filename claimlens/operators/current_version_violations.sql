SELECT CAST(COUNT(CASE WHEN current_versions IS NOT NULL AND current_versions <> 1 THEN 1 END) AS BIGINT)
       AS invalid_current_version_codes
FROM (SELECT SUM(CAST(is_current AS INTEGER)) AS current_versions FROM products GROUP BY product_code)
