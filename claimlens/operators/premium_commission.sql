-- uses: fact_claims
SELECT product_code, product_version, claim_count, avg_premium, commission_rate,
       CAST(claim_count * avg_premium AS BIGINT) AS estimated_premium,
       CAST(CAST(claim_count AS BIGINT) * avg_premium * commission_rate AS DOUBLE) / 100.0 AS estimated_commission
FROM (
    SELECT product_code, product_version, CAST(COUNT(claim_id) AS BIGINT) AS claim_count,
           MIN(avg_premium) AS avg_premium, MIN(commission_rate) AS commission_rate
    FROM fact_claims
    GROUP BY product_code, product_version
)
