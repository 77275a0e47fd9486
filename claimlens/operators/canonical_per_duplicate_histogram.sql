SELECT canonical_records, CAST(COUNT(*) AS BIGINT) AS id_count
FROM (
    SELECT customer_id,
           CAST(COUNT(CASE WHEN name = 'Customer_' || CAST(customer_id AS VARCHAR) THEN 1 END) AS BIGINT) AS canonical_records
    FROM customers
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
    HAVING COUNT(*) > 1
)
GROUP BY canonical_records
ORDER BY canonical_records
