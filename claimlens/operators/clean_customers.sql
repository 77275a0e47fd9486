-- One surviving customer row per non-NULL id: canonical name first (a NULL name
-- last), latest registration, highest lifetime value, then name, country, tier.
SELECT customer_id, name, country, registration_date, tier, lifetime_value
FROM (
    SELECT *,
           row_number() OVER (
               PARTITION BY customer_id
               ORDER BY
                   CASE WHEN name = 'Customer_' || CAST(customer_id AS VARCHAR) THEN 0
                        WHEN name IS NOT NULL THEN 1 ELSE 2 END,
                   registration_date DESC NULLS LAST,
                   lifetime_value DESC NULLS LAST,
                   name ASC NULLS LAST,
                   country ASC NULLS LAST,
                   tier ASC NULLS LAST
           ) AS rn
    FROM customers
    WHERE customer_id IS NOT NULL
) AS ranked
WHERE rn = 1
