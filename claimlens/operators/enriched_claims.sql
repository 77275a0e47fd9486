-- uses: clean_customers
-- Each claims row with its surviving customer, or NULL customer columns.
SELECT c.claim_id, c.customer_id, CAST(c.claim_date AS DATE) AS claim_date, c.claim_type,
       c.claim_amount, c.status, c.country AS claim_country,
       k.name AS customer_name, k.country AS customer_country, k.registration_date, k.tier,
       k.lifetime_value,
       CASE WHEN k.customer_id IS NOT NULL THEN 'MATCHED' ELSE 'UNMATCHED' END AS customer_match_status
FROM claims AS c
LEFT JOIN clean_customers AS k ON c.customer_id = k.customer_id
