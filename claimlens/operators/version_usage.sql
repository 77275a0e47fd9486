-- uses: fact_claims
SELECT claim_type, product_version, CAST(COUNT(*) AS BIGINT) AS claim_count
FROM fact_claims
GROUP BY claim_type, product_version
ORDER BY claim_type ASC NULLS LAST, product_version ASC NULLS LAST
