-- uses: fact_claims
SELECT *, COALESCE(tier, 'UNKNOWN') AS customer_tier FROM fact_claims
