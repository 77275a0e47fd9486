-- uses: fact_claims
SELECT claim_count, approved_claims,
       COALESCE(CAST(round(CAST(CAST(CAST(approved_claims AS DOUBLE) / NULLIF(CAST(claim_count AS DOUBLE), 0) * 100 AS VARCHAR)
           AS DECIMAL(38,20)), 2) AS DOUBLE), 0.0) AS approval_rate
FROM (
    SELECT CAST(COUNT(claim_id) AS BIGINT) AS claim_count,
           CAST(COUNT(CASE WHEN status = 'APPROVED' THEN 1 END) AS BIGINT) AS approved_claims
    FROM fact_claims
)
