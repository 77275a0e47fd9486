SELECT customer_id, CAST(COUNT(*) AS BIGINT) AS record_count,
       MIN(registration_date) AS min_registration_date, MAX(registration_date) AS max_registration_date
FROM customers
GROUP BY customer_id
HAVING COUNT(*) > 1
