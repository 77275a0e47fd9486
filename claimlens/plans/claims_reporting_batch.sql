-- uses: kpi_summary, product_summary, risk_summary, customer_tier_summary, country_summary, status_summary, monthly_summary, customer_summary, health_life_portfolio, property_casualty_portfolio
SELECT 'kpi_summary' AS mart, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COALESCE(SUM(total_claims), 0) AS BIGINT) AS claim_count FROM kpi_summary
UNION ALL SELECT 'product_summary', CAST(COUNT(*) AS BIGINT), CAST(COALESCE(SUM(claim_count), 0) AS BIGINT) FROM product_summary
UNION ALL SELECT 'risk_summary', CAST(COUNT(*) AS BIGINT), CAST(COALESCE(SUM(claim_count), 0) AS BIGINT) FROM risk_summary
UNION ALL SELECT 'customer_tier_summary', CAST(COUNT(*) AS BIGINT), CAST(COALESCE(SUM(claim_count), 0) AS BIGINT) FROM customer_tier_summary
UNION ALL SELECT 'country_summary', CAST(COUNT(*) AS BIGINT), CAST(COALESCE(SUM(claim_count), 0) AS BIGINT) FROM country_summary
UNION ALL SELECT 'status_summary', CAST(COUNT(*) AS BIGINT), CAST(COALESCE(SUM(claim_count), 0) AS BIGINT) FROM status_summary
UNION ALL SELECT 'monthly_summary', CAST(COUNT(*) AS BIGINT), CAST(COALESCE(SUM(claim_count), 0) AS BIGINT) FROM monthly_summary
UNION ALL SELECT 'customer_summary', CAST(COUNT(*) AS BIGINT), CAST(COALESCE(SUM(claim_count), 0) AS BIGINT) FROM customer_summary
UNION ALL SELECT 'health_life_portfolio', CAST(COUNT(*) AS BIGINT), CAST(COALESCE(SUM(claim_count), 0) AS BIGINT) FROM health_life_portfolio
UNION ALL SELECT 'property_casualty_portfolio', CAST(COUNT(*) AS BIGINT), CAST(COALESCE(SUM(claim_count), 0) AS BIGINT) FROM property_casualty_portfolio
