SELECT customer_id, name, country, registration_date, tier, lifetime_value,
       name = 'Customer_' || CAST(customer_id AS VARCHAR) AS is_canonical_name
FROM customers
