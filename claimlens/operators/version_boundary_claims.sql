-- uses: fact_claims
SELECT product_code, product_version,
       CAST(COUNT(CASE WHEN claim_date = product_effective_date THEN 1 END) AS BIGINT) AS first_day_claims,
       CAST(COUNT(CASE WHEN claim_date = product_end_date THEN 1 END) AS BIGINT) AS last_day_claims
FROM fact_claims
WHERE product_code IS NOT NULL
GROUP BY product_code, product_version
