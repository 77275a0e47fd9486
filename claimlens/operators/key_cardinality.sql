SELECT (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT DISTINCT customer_id FROM claims)) AS claim_customer_ids,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT DISTINCT customer_id FROM customers)) AS customer_ids
