SELECT CAST(COUNT(*) AS BIGINT) AS row_count,
       (SELECT CAST(COUNT(CASE WHEN n > 1 THEN 1 END) AS BIGINT)
          FROM (SELECT COUNT(*) AS n FROM customers GROUP BY customer_id)) AS duplicate_customer_ids,
       CAST(COUNT(CASE WHEN customer_id IS NULL THEN 1 END) AS BIGINT) AS null_customer_ids,
       CAST(COUNT(CASE WHEN tier IS NOT NULL AND tier NOT IN ('BRONZE', 'SILVER', 'GOLD', 'PLATINUM') THEN 1 END) AS BIGINT) AS invalid_tier
FROM customers
