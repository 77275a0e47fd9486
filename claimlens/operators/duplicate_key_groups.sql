-- Key values (NULL grouping with NULL) held by two or more rows, per source.
SELECT 'claims' AS table_name, 'claim_id' AS key_columns,
       CAST(COUNT(CASE WHEN n > 1 THEN 1 END) AS BIGINT) AS duplicate_groups
FROM (SELECT COUNT(*) AS n FROM claims GROUP BY claim_id)
UNION ALL
SELECT 'customers', 'customer_id', CAST(COUNT(CASE WHEN n > 1 THEN 1 END) AS BIGINT)
FROM (SELECT COUNT(*) AS n FROM customers GROUP BY customer_id)
UNION ALL
SELECT 'products', 'product_code,version', CAST(COUNT(CASE WHEN n > 1 THEN 1 END) AS BIGINT)
FROM (SELECT COUNT(*) AS n FROM products GROUP BY product_code, version)
