-- uses: portfolio_rows
SELECT portfolio, claim_country,
       CAST(COALESCE(SUM(COALESCE(claim_count, 0)), 0) AS BIGINT) AS claim_count,
       CAST(SUM(CAST(COALESCE(total_claim_amount, 0) AS DECIMAL(28,2))) AS DOUBLE) AS total_claim_amount
FROM portfolio_rows
GROUP BY portfolio, claim_country
ORDER BY portfolio, claim_count DESC, claim_country ASC NULLS LAST
