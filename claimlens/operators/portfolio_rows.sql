-- uses: health_life_portfolio, property_casualty_portfolio
SELECT 'health_life' AS portfolio, customer_tier AS category, claim_country, product_code, product_name,
       CAST(NULL AS INTEGER) AS product_version, claim_count, total_claim_amount, approved_claims, approval_rate
FROM health_life_portfolio
UNION ALL
SELECT 'property_casualty', risk_category, claim_country, product_code, product_name,
       product_version, claim_count, total_claim_amount, approved_claims, approval_rate
FROM property_casualty_portfolio
