-- Claims rows with no customers row of the same id; NULL ids never match.
SELECT c.*
FROM claims AS c
WHERE NOT EXISTS (SELECT 1 FROM customers AS k WHERE k.customer_id = c.customer_id)
