-- uses: clean_customers
SELECT (SELECT CAST(COUNT(*) AS BIGINT) FROM customers) AS raw_rows,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM customers WHERE customer_id IS NULL) AS raw_null_ids,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM clean_customers) AS clean_rows,
       (SELECT CAST(COUNT(DISTINCT customer_id) AS BIGINT) FROM clean_customers) AS clean_distinct_ids,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM clean_customers WHERE customer_id IS NULL) AS clean_null_ids,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM (
            SELECT customer_id FROM clean_customers WHERE customer_id IS NOT NULL
            GROUP BY customer_id HAVING COUNT(*) > 1)) AS clean_repeated_ids
