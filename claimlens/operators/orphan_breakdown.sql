-- uses: orphan_claims
SELECT CAST(COUNT(*) AS BIGINT) AS orphan_claims,
       CAST(COUNT(CASE WHEN customer_id IS NULL THEN 1 END) AS BIGINT) AS null_customer_id
FROM orphan_claims
