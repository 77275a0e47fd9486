-- uses: fact_claims
SELECT CAST(row_number() OVER (ORDER BY total_claim_amount DESC NULLS LAST, customer_id ASC) AS INTEGER) AS rank,
       customer_id, customer_name, tier, claim_count, total_claim_amount
FROM (
    SELECT customer_id, MAX(customer_name) AS customer_name, MAX(tier) AS tier,
           CAST(COUNT(claim_id) AS BIGINT) AS claim_count,
           CAST(SUM(CAST(claim_amount AS DECIMAL(28,2))) AS DOUBLE) AS total_claim_amount
    FROM fact_claims
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
ORDER BY total_claim_amount DESC NULLS LAST, customer_id ASC
LIMIT 100
