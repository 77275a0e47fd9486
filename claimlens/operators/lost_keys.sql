-- uses: clean_customers
SELECT
    (SELECT CAST(COUNT(DISTINCT customer_id) AS BIGINT) FROM customers) AS raw_distinct_ids,
    (SELECT CAST(COUNT(*) AS BIGINT) FROM customers WHERE customer_id IS NULL) AS raw_null_id_rows,
    (SELECT CAST(COUNT(DISTINCT customer_id) AS BIGINT) FROM clean_customers) AS clean_distinct_ids,
    (SELECT CAST(COUNT(*) AS BIGINT) FROM (
        SELECT DISTINCT customer_id FROM customers WHERE customer_id IS NOT NULL
        EXCEPT
        SELECT customer_id FROM clean_customers
    )) AS lost_ids
