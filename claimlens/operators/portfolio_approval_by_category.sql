-- uses: portfolio_rows
SELECT portfolio, category,
       COALESCE(CAST(round(CAST(CAST(CAST(SUM(COALESCE(approved_claims, 0)) AS DOUBLE) / NULLIF(CAST(SUM(COALESCE(claim_count, 0)) AS DOUBLE), 0) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE), 0.0) AS approval_rate
FROM portfolio_rows
GROUP BY portfolio, category
