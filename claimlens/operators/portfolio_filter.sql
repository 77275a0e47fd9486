-- uses: fact_claims
SELECT 'health_life' AS portfolio, * FROM fact_claims WHERE product_code IN ('HEALTH', 'LIFE')
UNION ALL
SELECT 'property_casualty' AS portfolio, * FROM fact_claims WHERE product_code IN ('AUTO', 'HOME')
