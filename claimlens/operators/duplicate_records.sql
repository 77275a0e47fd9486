SELECT k.*
FROM customers AS k
WHERE k.customer_id IN (
    SELECT customer_id FROM customers
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id HAVING COUNT(*) > 1
)
ORDER BY k.customer_id ASC, k.registration_date ASC NULLS LAST
