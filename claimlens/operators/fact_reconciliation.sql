-- uses: fact_claims
SELECT fact_row_count, raw_claim_count, fact_row_count = raw_claim_count AS row_count_reconciliation,
       duplicate_claim_ids, unmatched_products, unmatched_customers
FROM (
    SELECT CAST(COUNT(*) AS BIGINT) AS fact_row_count,
           (SELECT CAST(COUNT(*) AS BIGINT) FROM claims) AS raw_claim_count,
           (SELECT CAST(COUNT(CASE WHEN n > 1 THEN 1 END) AS BIGINT)
              FROM (SELECT COUNT(*) AS n FROM fact_claims GROUP BY claim_id)) AS duplicate_claim_ids,
           CAST(COUNT(CASE WHEN product_code IS NULL THEN 1 END) AS BIGINT) AS unmatched_products,
           CAST(COUNT(CASE WHEN customer_match_status = 'UNMATCHED' THEN 1 END) AS BIGINT) AS unmatched_customers
    FROM fact_claims
)
