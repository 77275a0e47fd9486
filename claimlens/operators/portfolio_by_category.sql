-- uses: portfolio_rows
SELECT portfolio, category, CAST(COALESCE(SUM(COALESCE(claim_count, 0)), 0) AS BIGINT) AS claim_count
FROM portfolio_rows
GROUP BY portfolio, category
ORDER BY portfolio, claim_count DESC, category ASC NULLS LAST
