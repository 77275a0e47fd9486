-- uses: portfolio_rows
SELECT p.portfolio, total_claims, total_amount,
       COALESCE(total_amount / NULLIF(CAST(total_claims AS DOUBLE), 0), 0.0) AS average_claim,
       approved_claims,
       COALESCE(CAST(round(CAST(CAST(CAST(approved_claims AS DOUBLE) / NULLIF(CAST(total_claims AS DOUBLE), 0) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE), 0.0) AS approval_rate
FROM (VALUES ('health_life'), ('property_casualty')) AS p(portfolio)
LEFT JOIN (
    SELECT portfolio,
           CAST(SUM(COALESCE(claim_count, 0)) AS BIGINT) AS c,
           CAST(SUM(CAST(COALESCE(total_claim_amount, 0) AS DECIMAL(28,2))) AS DOUBLE) AS a,
           CAST(SUM(COALESCE(approved_claims, 0)) AS BIGINT) AS ap
    FROM portfolio_rows GROUP BY portfolio
) AS s ON s.portfolio = p.portfolio,
LATERAL (SELECT COALESCE(s.c, 0) AS total_claims, COALESCE(s.a, 0.0) AS total_amount,
                COALESCE(s.ap, 0) AS approved_claims)
