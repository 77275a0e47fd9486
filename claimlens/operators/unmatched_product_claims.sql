-- uses: fact_claims
SELECT f.claim_id, f.claim_type, f.claim_date,
       CASE WHEN f.claim_type IS NULL
                 OR NOT EXISTS (SELECT 1 FROM products AS p WHERE p.product_code = f.claim_type) THEN 'unknown_type'
            WHEN f.claim_date IS NULL THEN 'no_date'
            ELSE 'no_version_on_date' END AS reason
FROM fact_claims AS f
WHERE f.product_code IS NULL
