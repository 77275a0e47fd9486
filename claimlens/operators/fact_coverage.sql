-- uses: fact_claims
SELECT CAST(COUNT(*) AS BIGINT) AS total_claims,
       CAST(COUNT(CASE WHEN product_code IS NULL THEN 1 END) AS BIGINT) AS unmatched_products,
       CAST(COUNT(CASE WHEN customer_match_status = 'UNMATCHED' THEN 1 END) AS BIGINT) AS unmatched_customers
FROM fact_claims
