-- uses: portfolio_rows
SELECT portfolio, position, category, claim_country, product_code, product_name, product_version,
       claim_count, total_claim_amount, approval_rate, mart_rows
FROM (
    SELECT *,
           CAST(row_number() OVER (
               PARTITION BY portfolio
               ORDER BY CASE WHEN portfolio = 'health_life' THEN category ELSE claim_country END ASC NULLS LAST,
                        CASE WHEN portfolio = 'health_life' THEN claim_country ELSE category END ASC NULLS LAST,
                        product_code ASC NULLS LAST, product_name ASC NULLS LAST, product_version ASC NULLS LAST
           ) AS INTEGER) AS position,
           CAST(COUNT(*) OVER (PARTITION BY portfolio) AS BIGINT) AS mart_rows
    FROM portfolio_rows
)
WHERE position <= 20
