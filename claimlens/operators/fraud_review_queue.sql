WITH once AS (
    SELECT DISTINCT claim_id, customer_id, CAST(claim_date AS DATE) AS claim_date, claim_type, claim_amount FROM claims
), medians AS (
    SELECT claim_type, quantile_cont(claim_amount, 0.5) AS median FROM once GROUP BY claim_type
), busy AS (
    SELECT a.customer_id, a.claim_date
    FROM (SELECT DISTINCT customer_id, claim_date FROM once) AS a
    JOIN once AS b ON a.customer_id = b.customer_id AND b.claim_date BETWEEN a.claim_date - 29 AND a.claim_date
    GROUP BY ALL
    HAVING COUNT(DISTINCT b.claim_id) >= 5
), twins AS (
    SELECT DISTINCT a.*
    FROM once AS a
    JOIN once AS b ON a.customer_id = b.customer_id AND a.claim_type = b.claim_type AND a.claim_amount = b.claim_amount
                  AND a.claim_id <> b.claim_id AND b.claim_date BETWEEN a.claim_date - 30 AND a.claim_date + 30
)
SELECT *, CAST(frequent AS INTEGER) + CAST(large AS INTEGER) + CAST(repeated AS INTEGER) AS reason_count
FROM (
    SELECT o.*,
           b.customer_id IS NOT NULL AS frequent,
           COALESCE(o.claim_amount > 5 * m.median, FALSE) AS large,
           t.claim_id IS NOT NULL AS repeated
    FROM once AS o
    LEFT JOIN busy AS b ON o.customer_id = b.customer_id AND o.claim_date = b.claim_date
    LEFT JOIN medians AS m ON o.claim_type = m.claim_type
    LEFT JOIN twins AS t ON o.claim_id = t.claim_id AND o.customer_id = t.customer_id AND o.claim_date = t.claim_date
                        AND o.claim_type = t.claim_type AND o.claim_amount = t.claim_amount
)
WHERE frequent OR large OR repeated
