-- uses: fact_claims
SELECT *, COALESCE(CAST(round(CAST(CAST(CAST(approved_claims AS DOUBLE) / NULLIF(CAST(claim_count AS DOUBLE), 0) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE), 0.0) AS approval_rate
FROM (
    SELECT strftime(claim_date, '%Y-%m') AS claim_month, product_code,
           CAST(COUNT(claim_id) AS BIGINT) AS claim_count,
       CAST(SUM(CAST(claim_amount AS DECIMAL(28,2))) AS DOUBLE) AS total_claim_amount,
       CAST(SUM(CAST(claim_amount AS DECIMAL(28,2))) AS DOUBLE) / NULLIF(COUNT(claim_amount), 0) AS average_claim_amount,
           CAST(COUNT(CASE WHEN status = 'APPROVED' THEN 1 END) AS BIGINT) AS approved_claims
    FROM fact_claims
    GROUP BY strftime(claim_date, '%Y-%m'), product_code
)
