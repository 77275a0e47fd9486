-- uses: products_dated
SELECT v.product_code, v.change_date, v.premium_before, v.premium_after,
       COUNT(CASE WHEN CAST(c.claim_date AS DATE) < v.change_date THEN 1 END) AS claims_before,
       COUNT(CASE WHEN CAST(c.claim_date AS DATE) >= v.change_date THEN 1 END) AS claims_after,
       CAST(SUM(CASE WHEN CAST(c.claim_date AS DATE) < v.change_date THEN CAST(c.claim_amount AS DECIMAL(28,2)) END) AS DOUBLE)
         / NULLIF(COUNT(CASE WHEN CAST(c.claim_date AS DATE) < v.change_date THEN c.claim_amount END), 0) AS average_amount_before,
       CAST(SUM(CASE WHEN CAST(c.claim_date AS DATE) >= v.change_date THEN CAST(c.claim_amount AS DECIMAL(28,2)) END) AS DOUBLE)
         / NULLIF(COUNT(CASE WHEN CAST(c.claim_date AS DATE) >= v.change_date THEN c.claim_amount END), 0) AS average_amount_after
FROM (
    SELECT product_code, effective_date AS change_date, MIN(avg_premium) AS premium_after,
           LAG(MIN(avg_premium)) OVER (PARTITION BY product_code ORDER BY effective_date) AS premium_before,
           ROW_NUMBER() OVER (PARTITION BY product_code ORDER BY effective_date) AS start_number
    FROM products_dated
    WHERE effective_date IS NOT NULL
    GROUP BY product_code, effective_date
) AS v
LEFT JOIN claims AS c
  ON c.claim_type = v.product_code
 AND CAST(c.claim_date AS DATE) BETWEEN v.change_date - 30 AND v.change_date + 29
WHERE v.start_number > 1
GROUP BY ALL
