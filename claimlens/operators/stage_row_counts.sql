-- uses: clean_customers, enriched_claims, fact_claims
SELECT 'claims' AS stage, CAST(COUNT(*) AS BIGINT) AS row_count FROM claims
UNION ALL SELECT 'customers', CAST(COUNT(*) AS BIGINT) FROM customers
UNION ALL SELECT 'products', CAST(COUNT(*) AS BIGINT) FROM products
UNION ALL SELECT 'clean_customers', CAST(COUNT(*) AS BIGINT) FROM clean_customers
UNION ALL SELECT 'enriched_claims', CAST(COUNT(*) AS BIGINT) FROM enriched_claims
UNION ALL SELECT 'fact', CAST(COUNT(*) AS BIGINT) FROM fact_claims
