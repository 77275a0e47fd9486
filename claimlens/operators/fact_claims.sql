-- uses: enriched_claims, products_dated
-- The claim fact: every product version in force on the claim date, both ends inclusive.
SELECT e.*,
       p.product_code, p.product_name, p.avg_premium, p.commission_rate, p.risk_category,
       p.effective_date AS product_effective_date, p.end_date AS product_end_date,
       p.version AS product_version, p.is_current AS product_is_current
FROM enriched_claims AS e
LEFT JOIN products_dated AS p
  ON e.claim_type = p.product_code
 AND p.effective_date <= e.claim_date
 AND (p.end_date IS NULL OR e.claim_date <= p.end_date)
