SELECT name = 'Customer_' || CAST(customer_id AS VARCHAR) AS is_canonical_name,
       CAST(COUNT(*) AS BIGINT) AS row_count
FROM customers
GROUP BY 1
