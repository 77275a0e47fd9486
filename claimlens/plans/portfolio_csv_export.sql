-- uses: health_life_portfolio, property_casualty_portfolio
SELECT 'health_life' AS portfolio, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COALESCE(SUM(claim_count), 0) AS BIGINT) AS claim_count
FROM health_life_portfolio
UNION ALL
SELECT 'property_casualty', CAST(COUNT(*) AS BIGINT), CAST(COALESCE(SUM(claim_count), 0) AS BIGINT)
FROM property_casualty_portfolio
