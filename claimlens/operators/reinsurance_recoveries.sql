-- uses: claims_feed_cleansing
SELECT claim_id, CAST(year(claim_date) AS INTEGER) AS claim_year, claim_date, claim_type, claim_amount,
       CAST(recovered AS DOUBLE) AS recovered_amount, CAST(excess + 100000 - recovered AS DOUBLE) AS retained_amount
FROM (
    SELECT *, LEAST(excess, GREATEST(2000000 - COALESCE(SUM(excess) OVER (
        PARTITION BY year(claim_date) ORDER BY claim_date, claim_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), 0)) AS recovered
    FROM (SELECT *, CAST(claim_amount AS DECIMAL(28, 2)) - 100000 AS excess FROM claims_feed_cleansing
          WHERE status = 'APPROVED' AND claim_date IS NOT NULL AND claim_amount > 100000 AND NOT isnan(claim_amount))
)
