-- uses: fact_claims
SELECT CAST(COUNT(claim_id) AS BIGINT) AS claim_count,
       CAST(SUM(CAST(claim_amount AS DECIMAL(28,2))) AS DOUBLE) AS total_claim_amount,
       CAST(SUM(CAST(claim_amount AS DECIMAL(28,2))) AS DOUBLE) / NULLIF(COUNT(claim_amount), 0) AS average_claim_amount
FROM fact_claims
