-- uses: fact_claims
SELECT CASE GROUPING(claim_country, product_code) WHEN 0 THEN 'country_product' WHEN 1 THEN 'country' ELSE 'all' END AS level,
       claim_country, product_code,
       CAST(COUNT(claim_id) AS BIGINT) AS claim_count,
       CAST(SUM(CAST(claim_amount AS DECIMAL(28,2))) AS DOUBLE) AS total_claim_amount,
       CAST(COUNT(CASE WHEN status = 'APPROVED' THEN 1 END) AS BIGINT) AS approved_claims,
       COALESCE(CAST(round(CAST(CAST(CAST(CAST(COUNT(CASE WHEN status = 'APPROVED' THEN 1 END) AS BIGINT) AS DOUBLE) / NULLIF(CAST(COUNT(claim_id) AS DOUBLE), 0) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE), 0.0) AS approval_rate
FROM fact_claims
GROUP BY ROLLUP (claim_country, product_code)
