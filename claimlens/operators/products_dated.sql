-- Products with validity text read as dates; unreadable text becomes NULL.
SELECT product_code, product_name, version,
       CASE WHEN regexp_matches(effective_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?$')
            THEN TRY_CAST(substr(effective_date, 1, 10) AS DATE) END AS effective_date,
       CASE WHEN regexp_matches(end_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?$')
            THEN TRY_CAST(substr(end_date, 1, 10) AS DATE) END AS end_date,
       is_current, avg_premium, commission_rate, risk_category
FROM products
