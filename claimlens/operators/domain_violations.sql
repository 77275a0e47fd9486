SELECT 'claims' AS table_name, 'status' AS column_name,
       CAST(COUNT(CASE WHEN status IS NOT NULL AND status NOT IN ('APPROVED', 'REJECTED', 'PENDING') THEN 1 END) AS BIGINT) AS violations
FROM claims
UNION ALL
SELECT 'claims', 'claim_type',
       CAST(COUNT(CASE WHEN claim_type IS NOT NULL AND claim_type NOT IN ('HEALTH', 'LIFE', 'AUTO', 'HOME') THEN 1 END) AS BIGINT)
FROM claims
UNION ALL
SELECT 'customers', 'tier',
       CAST(COUNT(CASE WHEN tier IS NOT NULL AND tier NOT IN ('BRONZE', 'SILVER', 'GOLD', 'PLATINUM') THEN 1 END) AS BIGINT)
FROM customers
