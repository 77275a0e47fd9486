-- On-time rows (ingested within 7 days of the claim time, read as UTC) counted per claim day.
SELECT CAST(claim_date AS DATE) AS claim_day,
       CAST(COUNT(*) AS BIGINT) AS claim_count,
       CAST(SUM(CAST(claim_amount AS DECIMAL(28,2))) AS DOUBLE) AS total_claim_amount
FROM claims
WHERE claim_date IS NOT NULL AND ingested_at IS NOT NULL
  AND epoch_us(ingested_at) <= epoch_us(claim_date) + 7 * CAST(86400000000 AS BIGINT)
GROUP BY CAST(claim_date AS DATE)
