SELECT 'claims' AS table_name, 'claim_amount' AS column_name,
       CAST(COUNT(CASE WHEN claim_amount < 0 THEN 1 END) AS BIGINT) AS negative_count
FROM claims
UNION ALL
SELECT 'customers', 'lifetime_value', CAST(COUNT(CASE WHEN lifetime_value < 0 THEN 1 END) AS BIGINT)
FROM customers
