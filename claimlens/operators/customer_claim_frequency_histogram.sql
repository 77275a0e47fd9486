SELECT claim_year, claims_per_customer, COUNT(*) AS customer_count
FROM (
    SELECT CAST(year(claim_date) AS INTEGER) AS claim_year, customer_id, COUNT(DISTINCT claim_id) AS claims_per_customer
    FROM claims
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
