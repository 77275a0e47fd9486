SELECT CAST(COUNT(*) AS BIGINT) AS dangling_claims
FROM claims AS c
WHERE c.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customers AS k WHERE k.customer_id = c.customer_id)
