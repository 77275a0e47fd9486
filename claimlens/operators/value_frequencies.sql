SELECT table_name, column_name, value, row_count
FROM (
    SELECT 'claims' AS table_name, 'claim_type' AS column_name, claim_type AS value, CAST(COUNT(*) AS BIGINT) AS row_count
    FROM claims GROUP BY claim_type
    UNION ALL
    SELECT 'claims', 'status', status, CAST(COUNT(*) AS BIGINT) FROM claims GROUP BY status
    UNION ALL
    SELECT 'claims', 'country', country, CAST(COUNT(*) AS BIGINT) FROM claims GROUP BY country
    UNION ALL
    SELECT 'customers', 'tier', tier, CAST(COUNT(*) AS BIGINT) FROM customers GROUP BY tier
    UNION ALL
    SELECT 'customers', 'country', country, CAST(COUNT(*) AS BIGINT) FROM customers GROUP BY country
)
ORDER BY table_name, column_name, row_count DESC, value ASC NULLS LAST
