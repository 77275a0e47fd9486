-- uses: enriched_claims
SELECT * FROM (
WITH coarse AS (
    SELECT CAST(year(claim_date) AS INTEGER) AS claim_year, claim_type, claim_country, COALESCE(tier, 'UNKNOWN') AS customer_tier,
           status, round(claim_amount / 100) * 100 AS claim_amount, customer_id
    FROM enriched_claims
), sized AS (
    SELECT c.*, s.customers
    FROM coarse AS c
    JOIN (SELECT claim_year, claim_type, claim_country, customer_tier, COUNT(DISTINCT customer_id) AS customers FROM coarse GROUP BY ALL) AS s
      ON c.claim_year IS NOT DISTINCT FROM s.claim_year AND c.claim_type IS NOT DISTINCT FROM s.claim_type
     AND c.claim_country IS NOT DISTINCT FROM s.claim_country AND c.customer_tier = s.customer_tier
), merged AS (
    SELECT c.*
    FROM sized AS c
    JOIN (SELECT claim_year, claim_type, customer_tier, COUNT(DISTINCT customer_id) AS customers FROM sized WHERE customers < 5 GROUP BY ALL) AS s
      ON c.claim_year IS NOT DISTINCT FROM s.claim_year AND c.claim_type IS NOT DISTINCT FROM s.claim_type AND c.customer_tier = s.customer_tier
    WHERE c.customers < 5 AND s.customers >= 5
)
SELECT claim_year, claim_type, claim_country, customer_tier, status, claim_amount FROM sized WHERE customers >= 5
UNION ALL
SELECT claim_year, claim_type, 'OTHER', customer_tier, status, claim_amount FROM merged
)
