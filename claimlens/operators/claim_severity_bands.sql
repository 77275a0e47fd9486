-- uses: fact_claims
SELECT product_code, product_version, amount_band, claim_count, total_claim_amount,
       CAST(round(CAST(CAST(CAST(claim_count AS DOUBLE) / CAST(SUM(claim_count) OVER (PARTITION BY product_code, product_version) AS DOUBLE) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS claim_share
FROM (
    SELECT product_code, product_version,
           CAST(CASE WHEN claim_amount IS NULL OR isnan(claim_amount) THEN NULL
                     WHEN claim_amount < 0 THEN 0 WHEN claim_amount < 10000 THEN 1 WHEN claim_amount < 25000 THEN 2
                     WHEN claim_amount < 50000 THEN 3 WHEN claim_amount < 100000 THEN 4
                     WHEN claim_amount < 1000000 THEN 5 ELSE 6 END AS INTEGER) AS amount_band,
           COUNT(*) AS claim_count,
           CAST(SUM(CASE WHEN NOT isnan(claim_amount) THEN CAST(claim_amount AS DECIMAL(28,2)) END) AS DOUBLE) AS total_claim_amount
    FROM fact_claims
    GROUP BY ALL
)
