SELECT MIN(claim_amount) AS min_amount, MAX(claim_amount) AS max_amount,
       CAST(SUM(CAST(claim_amount AS DECIMAL(28,2))) AS DOUBLE) / NULLIF(COUNT(claim_amount), 0) AS avg_amount,
       CAST(SUM(CAST(claim_amount AS DECIMAL(28,2))) AS DOUBLE) AS total_amount
FROM claims
