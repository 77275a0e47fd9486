-- uses: fact_claims
SELECT matched_versions, joined_rows, CAST(COUNT(*) AS BIGINT) AS claims
FROM (
    SELECT claim_id,
           CAST(COUNT(product_code) AS BIGINT) AS matched_versions,
           CAST(COUNT(*) AS BIGINT) AS joined_rows
    FROM fact_claims
    GROUP BY claim_id
)
GROUP BY matched_versions, joined_rows
ORDER BY matched_versions, joined_rows
