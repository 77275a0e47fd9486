-- uses: enriched_claims
SELECT customer_match_status, CAST(COUNT(*) AS BIGINT) AS row_count
FROM enriched_claims
GROUP BY customer_match_status
